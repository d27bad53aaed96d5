-- uses: dim_product
SELECT product_id, product_category_name,
       CASE WHEN product_category_name IS NULL THEN 'no_category' ELSE 'untranslated' END AS reason
FROM dim_product WHERE product_category_name_english IS NULL
