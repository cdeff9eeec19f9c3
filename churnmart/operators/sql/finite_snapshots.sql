-- The feature store, with NaN and infinite amounts as null.
SELECT * REPLACE (
    if(isfinite(monthly_charges), monthly_charges, NULL) AS monthly_charges,
    if(isfinite(total_charges), total_charges, NULL) AS total_charges
)
FROM customer_features_snapshot
