WITH facts AS (
    FROM fact_customer_churn UNION ALL SELECT * EXCLUDE (staging_id) FROM fact_staging
), members AS ${stored_members}, natural_keys (dimension, columns) AS (
    VALUES
        ('contract', ['contract', 'paperless_billing']),
        ('payment_method', ['payment_method']),
        ('internet_service', ['internet_service']),
        ('service_bundle', [
            'phone_service', 'multiple_lines', 'online_security', 'online_backup',
            'device_protection', 'tech_support', 'streaming_tv', 'streaming_movies'
        ])
), pointers AS (
    FROM (SELECT COLUMNS('customer_id|_sk$')::VARCHAR FROM facts)
    UNPIVOT INCLUDE NULLS (target FOR name IN (COLUMNS(*)))
), targets AS (
    SELECT 'customer_id' AS name, customer_id AS target FROM dim_customer
    UNION ALL SELECT dimension || '_sk', sk::VARCHAR FROM members
), pointer_names AS (
    SELECT 'customer_id' AS wanted UNION ALL SELECT dimension || '_sk' FROM natural_keys
), counted (table_name, rule, violations) AS (
    SELECT
        'dim_customer',
        unnest(['not null (customer_id)', 'primary key (customer_id)']),
        unnest([count(*) - count(customer_id), count(customer_id) - count(DISTINCT customer_id)])
    FROM dim_customer
    UNION ALL
    SELECT
        'dim_' || dimension,
        unnest([
            format('not null ({}_sk)', dimension),
            format('primary key ({}_sk)', dimension),
            format('unique ({})', array_to_string(columns, ', '))
        ]),
        unnest([
            count(member) - count(sk),
            count(sk) - count(DISTINCT sk),
            count(member) - count(DISTINCT member)
        ])
    FROM natural_keys LEFT JOIN members USING (dimension)
    GROUP BY dimension, columns
    UNION ALL
    SELECT
        'dim_' || dimension,
        format('not null ({})', name),
        count(member) - count(member[list_position(columns, name)])
    FROM (SELECT *, unnest(columns) AS name FROM natural_keys) LEFT JOIN members USING (dimension)
    GROUP BY dimension, name
    UNION ALL
    SELECT
        'fact_customer_churn',
        unnest(['domain (churn)', 'primary key (customer_id)']),
        unnest([
            count(*) FILTER (churn NOT IN (0, 1)), count(customer_id) - count(DISTINCT customer_id)
        ])
    FROM facts
    UNION ALL
    SELECT
        'fact_customer_churn',
        unnest([format('not null ({})', wanted), format('foreign key ({})', wanted)]),
        unnest([
            (SELECT count(*) FROM pointers WHERE name = wanted AND target IS NULL),
            (SELECT count(target) FROM pointers ANTI JOIN targets USING (name, target) WHERE name = wanted)
        ])
    FROM pointer_names
    UNION ALL
    SELECT
        'customer_features_snapshot',
        unnest([
            'not null (as_of_date)', 'not null (customer_id)', 'domain (churn)',
            'primary key (as_of_date, customer_id)'
        ]),
        unnest([
            count(*) - count(as_of_date),
            count(*) - count(customer_id),
            count(*) FILTER (churn NOT IN (0, 1)),
            count(as_of_date || customer_id) - count(DISTINCT as_of_date || customer_id)
        ])
    FROM customer_features_snapshot
)
FROM counted
