SELECT * EXCLUDE (arrival_id, event_enqueued_ts) FROM card_live
