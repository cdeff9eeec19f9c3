WITH listed AS (
    SELECT
        as_of_date, customer_id, churn, monthly_charges,
        [
            phone_service, multiple_lines, online_security, online_backup, device_protection,
            tech_support, streaming_tv, streaming_movies,
            contract, paperless_billing, payment_method, internet_service
        ] AS plan
    FROM ${finite_snapshots}
), steps AS (
    SELECT
        this.*,
        this.monthly_charges - prior.monthly_charges AS charge_change,
        len(list_filter(range(1, 13), lambda n: this.plan[n] <> prior.plan[n])) > 0 AS is_change,
        len(list_filter(range(1, 9), lambda n: prior.plan[n] = 'Yes' AND this.plan[n] <> 'Yes')) AS dropped
    FROM listed AS this ASOF LEFT JOIN listed AS prior
        ON this.customer_id = prior.customer_id AND this.as_of_date > prior.as_of_date
)
SELECT
    this.as_of_date,
    this.customer_id,
    any_value(this.charge_change) AS charge_change,
    avg(past.monthly_charges) FILTER (this.as_of_date - past.as_of_date < 180) AS mean_charge,
    count(*) FILTER (past.is_change AND this.as_of_date - past.as_of_date < 180)::INT AS plan_changes,
    min(this.as_of_date - past.as_of_date) FILTER (past.is_change)::INT AS days_since_change,
    any_value(this.dropped)::INT AS services_dropped,
    count(*) FILTER (past.churn = 1 AND past.as_of_date < this.as_of_date)::INT AS earlier_churns
FROM steps AS this JOIN steps AS past
    ON this.customer_id = past.customer_id AND past.as_of_date <= this.as_of_date
GROUP BY this.as_of_date, this.customer_id
