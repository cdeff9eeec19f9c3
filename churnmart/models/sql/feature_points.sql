-- The points of every row of a table called "subjects", per model version and feature with rules.
WITH feature_values AS (
    SELECT
        *,
        map {
            'gender': gender, 'partner': partner, 'dependents': dependents, 'contract': contract,
            'paperless_billing': paperless_billing, 'payment_method': payment_method,
            'internet_service': internet_service, 'phone_service': phone_service,
            'multiple_lines': multiple_lines, 'online_security': online_security,
            'online_backup': online_backup, 'device_protection': device_protection,
            'tech_support': tech_support, 'streaming_tv': streaming_tv,
            'streaming_movies': streaming_movies
        } AS texts,
        map {
            'tenure': tenure::DOUBLE, 'monthly_charges': monthly_charges,
            'total_charges': total_charges, 'senior_citizen': senior_citizen
        } AS numbers
    FROM subjects
)
SELECT
    subject,
    model_version,
    feature,
    coalesce(sum(points) FILTER (
        feature = 'base'
        OR texts[feature] = category
        OR isfinite(numbers[feature])
            AND coalesce(numbers[feature] >= low_bound, true)
            AND coalesce(numbers[feature] < high_bound, true)
    ), 0)::BIGINT AS feature_points
FROM feature_values, scorecard_rules
GROUP BY ALL
