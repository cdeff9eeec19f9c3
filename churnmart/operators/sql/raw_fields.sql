-- One row per row and customer column of a table called "raw", under the column's warehouse name.
SELECT *, coalesce(raw_value IN ${missing_tokens}, true) AS is_missing
FROM raw UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (
        customerid AS customer_id, churn, tenure, monthlycharges AS monthly_charges,
        totalcharges AS total_charges, gender, seniorcitizen AS senior_citizen, partner, dependents,
        contract, paperlessbilling AS paperless_billing, paymentmethod AS payment_method,
        internetservice AS internet_service, phoneservice AS phone_service,
        multiplelines AS multiple_lines, onlinesecurity AS online_security,
        onlinebackup AS online_backup, deviceprotection AS device_protection,
        techsupport AS tech_support, streamingtv AS streaming_tv, streamingmovies AS streaming_movies
    )
)
