-- The records of the archived CSV files, cleaned. src_pos is the place in the whole delivery.
WITH raw AS (
    SELECT
        file_name,
        row_number() OVER (ORDER BY file_name, line_no) AS src_pos,
        fields[list_position(names, 'customerID')] AS customerid,
        fields[list_position(names, 'Churn')] AS churn,
        fields[list_position(names, 'tenure')] AS tenure,
        fields[list_position(names, 'MonthlyCharges')] AS monthlycharges,
        fields[list_position(names, 'TotalCharges')] AS totalcharges,
        fields[list_position(names, 'gender')] AS gender,
        fields[list_position(names, 'SeniorCitizen')] AS seniorcitizen,
        fields[list_position(names, 'Partner')] AS partner,
        fields[list_position(names, 'Dependents')] AS dependents,
        fields[list_position(names, 'Contract')] AS contract,
        fields[list_position(names, 'PaperlessBilling')] AS paperlessbilling,
        fields[list_position(names, 'PaymentMethod')] AS paymentmethod,
        fields[list_position(names, 'InternetService')] AS internetservice,
        fields[list_position(names, 'PhoneService')] AS phoneservice,
        fields[list_position(names, 'MultipleLines')] AS multiplelines,
        fields[list_position(names, 'OnlineSecurity')] AS onlinesecurity,
        fields[list_position(names, 'OnlineBackup')] AS onlinebackup,
        fields[list_position(names, 'DeviceProtection')] AS deviceprotection,
        fields[list_position(names, 'TechSupport')] AS techsupport,
        fields[list_position(names, 'StreamingTV')] AS streamingtv,
        fields[list_position(names, 'StreamingMovies')] AS streamingmovies
    FROM ${csv_lines}
    WHERE usable AND is_data AND NOT is_malformed
)
FROM ${cleaned_rows}
