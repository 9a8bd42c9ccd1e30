SELECT spread.*, coalesce(listed_as, 'enteral_nutrition') AS category
FROM $spread_boluses AS spread
LEFT JOIN $category_labels ON label = ordercategoryname
WHERE rate IS NOT NULL
