-- uses: classified_accounts
-- One row per eligible account and unordered dimension pair.
, acc AS (SELECT DISTINCT account_id, f_bureau_band, f_rating, f_app_active, f_is_seller, f_socio_tier FROM elig)
SELECT account_id, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'rating' AS dim2_name, f_rating AS dim2_value FROM acc
UNION ALL
SELECT account_id, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'app_active' AS dim2_name, f_app_active AS dim2_value FROM acc
UNION ALL
SELECT account_id, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'is_seller' AS dim2_name, f_is_seller AS dim2_value FROM acc
UNION ALL
SELECT account_id, 'bureau_band' AS dim1_name, f_bureau_band AS dim1_value, 'socio_tier' AS dim2_name, f_socio_tier AS dim2_value FROM acc
UNION ALL
SELECT account_id, 'rating' AS dim1_name, f_rating AS dim1_value, 'app_active' AS dim2_name, f_app_active AS dim2_value FROM acc
UNION ALL
SELECT account_id, 'rating' AS dim1_name, f_rating AS dim1_value, 'is_seller' AS dim2_name, f_is_seller AS dim2_value FROM acc
UNION ALL
SELECT account_id, 'rating' AS dim1_name, f_rating AS dim1_value, 'socio_tier' AS dim2_name, f_socio_tier AS dim2_value FROM acc
UNION ALL
SELECT account_id, 'app_active' AS dim1_name, f_app_active AS dim1_value, 'is_seller' AS dim2_name, f_is_seller AS dim2_value FROM acc
UNION ALL
SELECT account_id, 'app_active' AS dim1_name, f_app_active AS dim1_value, 'socio_tier' AS dim2_name, f_socio_tier AS dim2_value FROM acc
UNION ALL
SELECT account_id, 'is_seller' AS dim1_name, f_is_seller AS dim1_value, 'socio_tier' AS dim2_name, f_socio_tier AS dim2_value FROM acc
