-- Every row of the full extract, cleaned.
WITH raw AS (FROM subscriber_extract) FROM ${cleaned_rows}
