-- The rows of a table called "pairs", with the sorted names of the columns in which its structs
-- "before" and "after" differ.
SELECT
    *,
    list_sort(list_filter(
        [
            if(before.churn IS DISTINCT FROM after.churn, 'churn', NULL),
            if(before.tenure IS DISTINCT FROM after.tenure, 'tenure', NULL),
            if(
                before.monthly_charges IS DISTINCT FROM after.monthly_charges
                    AND coalesce(abs(before.monthly_charges - after.monthly_charges) > 0.005, true),
                'monthly_charges',
                NULL
            ),
            if(
                before.total_charges IS DISTINCT FROM after.total_charges
                    AND coalesce(abs(before.total_charges - after.total_charges) > 0.005, true),
                'total_charges',
                NULL
            ),
            if(before.gender IS DISTINCT FROM after.gender, 'gender', NULL),
            if(before.senior_citizen IS DISTINCT FROM after.senior_citizen, 'senior_citizen', NULL),
            if(before.partner IS DISTINCT FROM after.partner, 'partner', NULL),
            if(before.dependents IS DISTINCT FROM after.dependents, 'dependents', NULL),
            if(before.contract IS DISTINCT FROM after.contract, 'contract', NULL),
            if(before.paperless_billing IS DISTINCT FROM after.paperless_billing, 'paperless_billing', NULL),
            if(before.payment_method IS DISTINCT FROM after.payment_method, 'payment_method', NULL),
            if(before.internet_service IS DISTINCT FROM after.internet_service, 'internet_service', NULL),
            if(before.phone_service IS DISTINCT FROM after.phone_service, 'phone_service', NULL),
            if(before.multiple_lines IS DISTINCT FROM after.multiple_lines, 'multiple_lines', NULL),
            if(before.online_security IS DISTINCT FROM after.online_security, 'online_security', NULL),
            if(before.online_backup IS DISTINCT FROM after.online_backup, 'online_backup', NULL),
            if(before.device_protection IS DISTINCT FROM after.device_protection, 'device_protection', NULL),
            if(before.tech_support IS DISTINCT FROM after.tech_support, 'tech_support', NULL),
            if(before.streaming_tv IS DISTINCT FROM after.streaming_tv, 'streaming_tv', NULL),
            if(before.streaming_movies IS DISTINCT FROM after.streaming_movies, 'streaming_movies', NULL)
        ],
        lambda name: name IS NOT NULL
    )) AS differing
FROM pairs
