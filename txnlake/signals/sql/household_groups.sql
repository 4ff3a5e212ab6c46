WITH RECURSIVE cards AS (SELECT cc_num, bool_or(is_fraud = 1) AS defrauded FROM typed WHERE cc_num IS NOT NULL GROUP BY ALL),
holders AS (SELECT DISTINCT cc_num, first, last, dob FROM typed WHERE first <> '' AND last <> '' AND dob <> ''),
homes AS (SELECT DISTINCT cc_num, street, zip FROM typed WHERE street <> ''),
links AS (
    SELECT a.cc_num AS one, b.cc_num AS other FROM holders a JOIN holders b USING (first, last, dob)
    UNION SELECT a.cc_num, b.cc_num FROM homes a JOIN homes b USING (street, zip)
    UNION SELECT cc_num, cc_num FROM cards
),
reached AS (
    SELECT one AS cc_num, one AS start FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, start FROM reached JOIN links ON one = cc_num
)
SELECT cc_num, household_id, count(*) OVER household AS household_cards,
       count(*) FILTER (defrauded) OVER household AS defrauded_cards
FROM cards JOIN (SELECT cc_num, min(start) AS household_id FROM reached GROUP BY ALL) USING (cc_num)
WINDOW household AS (PARTITION BY household_id)
