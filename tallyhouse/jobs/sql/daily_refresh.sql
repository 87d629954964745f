-- The performance mart, with everything that was stored in place of the opening sheets.
WITH stage_transactions AS (FROM stored_transactions),
     described_transactions AS ({described_transactions}),
     sales AS ({sales}),
     clean_monthly_targets AS (
         FROM cleaned_target_loads QUALIFY rank() OVER (PARTITION BY record_id ORDER BY delivered_on NULLS FIRST) = 1),
     stage_monthly_targets AS ({stage_monthly_targets})
{sales_performance}
