-- Each feed's ten chapters with the highest volume from March to May 2025.
SELECT *, row_number() OVER (PARTITION BY feed ORDER BY amount DESC, bnf_chapter)::INT AS chapter_rank
FROM (
    SELECT feed, bnf_chapter,
           CASE feed WHEN 'EPD' THEN 'quantity' WHEN 'PCA' THEN 'items' ELSE 'total_quantity' END AS measure,
           sum(CASE feed WHEN 'EPD' THEN quantity WHEN 'PCA' THEN items ELSE total_quantity END) AS amount
    FROM described_facts
    WHERE year_month IN ('202503', '202504', '202505') AND bnf_chapter IS NOT NULL
    GROUP BY feed, bnf_chapter
)
QUALIFY chapter_rank <= 10
