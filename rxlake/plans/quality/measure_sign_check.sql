-- The values of each measure by sign, or by why they have none.
SELECT feed, column_name AS measure, count(*) FILTER (number < 0) AS neg_count,
       count(*) FILTER (number = 0) AS zero_count, count(*) FILTER (number > 0) AS positive_count,
       count(*) - count(filled) AS blank_count, count(filled) - count(number) AS unparsable_count
FROM (SELECT *, @filled(value) AS filled, @number(value) AS number FROM feed_cells WHERE is_measure)
GROUP BY feed, column_name
