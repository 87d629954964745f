WITH so_far AS (
    SELECT this.salesperson_id, this.month_start_date,
           (SELECT min(team) FROM stage_salespersons s WHERE s.salesperson_id = this.salesperson_id) AS team,
           sum(part.target_revenue_ngn)::DECIMAL(28, 2) AS ytd_target_ngn,
           sum(part.actual_revenue_ngn)::DECIMAL(28, 2) AS ytd_actual_ngn,
           (((ytd_actual_ngn * 10000000)::HUGEINT // (ytd_target_ngn * 100)::HUGEINT)::BIGINT * 0.001)::DECIMAL(28, 2)
               AS ytd_achievement_pct
    FROM effective_targets this
    JOIN effective_targets part
      ON part.salesperson_id = this.salesperson_id AND part.year = this.year AND part.month <= this.month
    GROUP BY this.salesperson_id, this.month_start_date
)
SELECT *, (rank() OVER (PARTITION BY team, month_start_date ORDER BY ytd_achievement_pct DESC))::INTEGER AS team_rank
FROM so_far
