SELECT * REPLACE (make_timestamp(epoch_us(event_enqueued_ts)) AS event_enqueued_ts) FROM card_live
