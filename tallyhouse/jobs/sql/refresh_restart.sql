-- The distributor mart of runs that were never stopped.
WITH stage_transactions AS (FROM stored_transactions), stage_distributors AS (FROM load_replace)
{distributor_summary}
