-- Every archived CSV line with its fields and the reading of its file's header.
WITH unmarked AS (
    SELECT * REPLACE (
        if(line_no = min(line_no) OVER (PARTITION BY file_name), ltrim(raw_line, chr(65279)), raw_line)
            AS raw_line
    )
    FROM extract_lines
), split AS (
    SELECT
        *,
        if(
            regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^,"][^,]*|),)*'),
            list_transform(
                regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,"][^,]*|),', 1),
                lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            ),
            NULL
        ) AS fields
    FROM unmarked
), headers AS (
    SELECT
        file_name,
        line_no AS header_no,
        list_transform(coalesce(fields, []), lambda name: if(name = 'customer_id', 'customerID', name))
            AS names,
        list_transform(
            [
                'customerID', 'Churn', 'tenure', 'MonthlyCharges', 'TotalCharges', 'gender',
                'SeniorCitizen', 'Partner', 'Dependents', 'Contract', 'PaperlessBilling',
                'PaymentMethod', 'InternetService', 'PhoneService', 'MultipleLines', 'OnlineSecurity',
                'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV', 'StreamingMovies'
            ],
            lambda wanted: len(list_filter(names, lambda name: name = wanted))
        ) AS mentions
    FROM split
    QUALIFY line_no = min(line_no) OVER (PARTITION BY file_name)
)
SELECT
    file_name,
    line_no,
    fields,
    names,
    list_min(mentions) = 1 AND list_max(mentions) = 1 AS usable,
    len(list_filter(mentions, lambda times: times = 0))::INT AS absent_columns,
    line_no > header_no AND raw_line <> '' AS is_data,
    is_data AND len(fields) IS DISTINCT FROM len(names) AS is_malformed
FROM split JOIN headers USING (file_name)
