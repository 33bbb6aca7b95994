-- The translations, completed with the manual ones.
SELECT * FROM raw_translation
UNION ALL
SELECT *
FROM (
    VALUES
        ('pc_gamer', 'pc_gamer'),
        ('portateis_cozinha_e_preparadores_de_alimentos', 'portable_kitchen_and_food_preparers'),
        ('unknown', 'unknown')
) AS manual(name, english)
WHERE name NOT IN (SELECT product_category_name FROM raw_translation)
