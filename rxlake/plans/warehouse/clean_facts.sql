-- The generic facts without the products that have no therapeutic chapter.
SELECT *
FROM generic_facts
WHERE vmp_amp NOT IN (SELECT vmp_amp FROM build_product_dimension WHERE coalesce(bnf_chapter, '') = '')
