SELECT *, (((1000 * p.prorated_revenue)::HUGEINT // nullif(households, 0))::BIGINT * 0.001)::DECIMAL(25, 2)
              AS revenue_per_household
FROM prorated_revenue p
