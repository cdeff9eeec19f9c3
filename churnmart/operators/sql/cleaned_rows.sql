-- The cleaned values of a table called "raw", with is_sound, total_source and the steps in between.
WITH filled AS (
    SELECT
        * EXCLUDE (gender, partner, dependents, contract, tenure, churn),
        if(customerid IN ${missing_tokens}, NULL, customerid) AS customer_id,
        if(churn IN ${missing_tokens}, NULL, churn) AS churn_text,
        if(tenure IN ${missing_tokens}, NULL, tenure) AS tenure_text,
        if(monthlycharges IN ${missing_tokens}, NULL, monthlycharges) AS monthly_text,
        if(totalcharges IN ${missing_tokens}, NULL, totalcharges) AS total_text,
        if(gender IN ${missing_tokens}, NULL, gender) AS gender,
        if(seniorcitizen IN ${missing_tokens}, NULL, seniorcitizen) AS senior_text,
        if(partner IN ${missing_tokens}, NULL, partner) AS partner,
        if(dependents IN ${missing_tokens}, NULL, dependents) AS dependents,
        if(contract IN ${missing_tokens}, NULL, contract) AS contract,
        if(paperlessbilling IN ${missing_tokens}, NULL, paperlessbilling) AS paperless_billing,
        if(paymentmethod IN ${missing_tokens}, NULL, paymentmethod) AS payment_method,
        if(internetservice IN ${missing_tokens}, NULL, internetservice) AS internet_service,
        if(phoneservice IN ${missing_tokens}, NULL, phoneservice) AS phone_service,
        if(multiplelines IN ${missing_tokens}, NULL, multiplelines) AS multiple_lines,
        if(onlinesecurity IN ${missing_tokens}, NULL, onlinesecurity) AS online_security,
        if(onlinebackup IN ${missing_tokens}, NULL, onlinebackup) AS online_backup,
        if(deviceprotection IN ${missing_tokens}, NULL, deviceprotection) AS device_protection,
        if(techsupport IN ${missing_tokens}, NULL, techsupport) AS tech_support,
        if(streamingtv IN ${missing_tokens}, NULL, streamingtv) AS streaming_tv,
        if(streamingmovies IN ${missing_tokens}, NULL, streamingmovies) AS streaming_movies
    FROM raw
), stripped AS (
    SELECT
        *,
        regexp_replace(
            COLUMNS('(.*)_text$'), '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g'
        ) AS '\1_stripped'
    FROM filled
), parsed AS (
    SELECT
        *,
        try_cast(regexp_extract(
            COLUMNS('(tenure|monthly|total|senior)_stripped'),
            '(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)$'
        ) AS DOUBLE) AS '\1_number'
    FROM stripped
), typed AS (
    SELECT
        *,
        if(lower(churn_stripped) = 'yes', 1, 0) AS churn,
        if(tenure_number = trunc(tenure_number), try_cast(tenure_number AS INT), NULL) AS tenure,
        if(senior_number = trunc(senior_number), try_cast(senior_number AS INT), NULL) AS senior_citizen,
        monthly_number AS monthly_charges
    FROM parsed
)
SELECT
    *,
    if(tenure = 0, 0, coalesce(total_number, monthly_charges * tenure)) AS total_charges,
    CASE
        WHEN tenure = 0 THEN 'zeroed'
        WHEN total_number IS NOT NULL THEN 'parsed'
        WHEN monthly_charges IS NOT NULL AND tenure IS NOT NULL THEN 'imputed'
        ELSE 'unknown'
    END AS total_source,
    list_count([
        customer_id, contract, paperless_billing, payment_method, internet_service, phone_service,
        multiple_lines, online_security, online_backup, device_protection, tech_support,
        streaming_tv, streaming_movies
    ]) = 13
    AND (tenure_text IS NULL OR tenure IS NOT NULL)
    AND (senior_text IS NULL OR senior_citizen IS NOT NULL)
    AND (monthly_text IS NULL OR monthly_charges IS NOT NULL) AS is_sound,
    struct_pack(
        customer_id, churn, tenure, monthly_charges, total_charges := total_charges, gender,
        senior_citizen, partner, dependents, contract, paperless_billing, payment_method,
        internet_service, phone_service, multiple_lines, online_security, online_backup,
        device_protection, tech_support, streaming_tv, streaming_movies
    ) AS cleaned
FROM typed
