-- The classified products, without the columns that only served to build the dimension.
SELECT * EXCLUDE (product_code, bnf_code, bnf_presentation_code, year_month)
FROM build_product_dimension
WHERE bnf_chapter <> ''
