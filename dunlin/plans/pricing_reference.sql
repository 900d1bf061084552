-- Reference computation of the product's pricing chain (DuckDB dialect), written
-- independently of the Spark jobs: a recursive query walks each cell's years with the
-- same per-step half-even rounding, then the factors, components and premium follow.
-- Tables mortality_rates, illness_rates and expense_loadings are views by name.
WITH RECURSIVE
terms(ppp) AS (VALUES (10), (15), (20), (30)),
sexes(sex) AS (VALUES ('M'), ('F')),
cells AS (
  SELECT s.sex, t.ppp, a.age_buy::INTEGER AS age_buy, (106 - a.age_buy)::INTEGER AS bpp
  FROM sexes s CROSS JOIN terms t CROSS JOIN range(18, 61) a(age_buy)
  WHERE a.age_buy <= least(60, 70 - t.ppp)),
grid AS (
  SELECT c.sex, c.ppp, c.age_buy, c.bpp, y.policy_year::INTEGER AS policy_year,
         (c.age_buy + y.policy_year - 1)::INTEGER AS age, (y.policy_year <= c.ppp)::INTEGER AS ppp_flag
  FROM cells c, LATERAL range(1, c.bpp + 1) y(policy_year)),
rates AS (
  SELECT g.*,
    CAST(CASE WHEN g.sex = 'M' THEN m.cl1 ELSE m.cl2 END AS DECIMAL(17,12)) AS qx,
    CAST(CASE WHEN g.sex = 'M' THEN i.k_male ELSE i.k_female END AS DECIMAL(17,12)) AS kx,
    CAST(CASE WHEN g.sex = 'M' THEN i.male ELSE i.female END AS DECIMAL(17,12)) AS qx_ci
  FROM grid g LEFT JOIN mortality_rates m ON m.age = g.age LEFT JOIN illness_rates i ON i.age = g.age),
decrements AS (
  SELECT *, CAST(round_even(CASE WHEN age = 105 THEN qx - qx_ci ELSE qx * (1 - kx) END, 12) AS DECIMAL(17,12)) AS qx_d
  FROM rates),
life AS (
  SELECT sex, ppp, age_buy, bpp, policy_year, age, ppp_flag, qx, qx_d, qx_ci,
         CAST(1 AS DECIMAL(17,12)) AS lx, CAST(1 AS DECIMAL(17,12)) AS lx_d,
         CAST(round_even(qx_d * 1, 12) AS DECIMAL(17,12)) AS dx_d,
         CAST(round_even(qx_ci * 1, 12) AS DECIMAL(17,12)) AS dx_ci
  FROM decrements WHERE policy_year = 1
  UNION ALL
  SELECT r.sex, r.ppp, r.age_buy, r.bpp, r.policy_year, r.age, r.ppp_flag, r.qx, r.qx_d, r.qx_ci,
         CAST(round_even(l.lx * (1 - l.qx), 12) AS DECIMAL(17,12)),
         CAST(l.lx_d - l.dx_d - l.dx_ci AS DECIMAL(17,12)),
         CAST(round_even(CAST(l.lx_d - l.dx_d - l.dx_ci AS DECIMAL(17,12)) * r.qx_d, 12) AS DECIMAL(17,12)),
         CAST(round_even(CAST(l.lx_d - l.dx_d - l.dx_ci AS DECIMAL(17,12)) * r.qx_ci, 12) AS DECIMAL(17,12))
  FROM life l JOIN decrements r
    ON r.sex = l.sex AND r.ppp = l.ppp AND r.age_buy = l.age_buy AND r.policy_year = l.policy_year + 1),
disc AS (
  SELECT l.*,
    dx_d::DOUBLE / pow(1.035, age + 1) AS cx, dx_ci::DOUBLE / pow(1.035, age + 1) AS ci_cx,
    lx::DOUBLE / pow(1.035, age) AS dx, lx_d::DOUBLE / pow(1.035, age) AS dx_d_,
    CASE least(policy_year, 6) WHEN 1 THEN e.r1 WHEN 2 THEN e.r2 WHEN 3 THEN e.r3 WHEN 4 THEN e.r4
         WHEN 5 THEN e.r5 ELSE e.r6_ END::DOUBLE * ppp_flag AS expense
  FROM life l LEFT JOIN expense_loadings e ON e.ppp = l.ppp),
factors AS (
  SELECT *, cx * pow(1.035, 0.5) AS cx_, ci_cx * pow(1.035, 0.5) AS ci_cx_,
    1.0 AS db1,
    CASE WHEN age < 75 THEN 0.1 ELSE 0.0 END AS db2_factor,
    CASE WHEN age >= 75 THEN 0.1 ELSE 0.0 END AS db3,
    least(ppp, policy_year)::DOUBLE AS db4,
    sum(dx * CASE WHEN age < 75 THEN 0.1 ELSE 0.0 END) OVER (PARTITION BY sex, ppp, age_buy ORDER BY policy_year DESC) / dx AS db2,
    coalesce(sum(dx * ppp_flag) OVER (PARTITION BY sex, ppp, age_buy ORDER BY policy_year DESC
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / dx * pow(1.035, 0.5) AS db5
  FROM disc),
components AS (
  SELECT sex, ppp, age_buy,
    sum(CASE WHEN policy_year = 1 THEN 0.5 * pow(1.035, -0.25) ELSE 1 END * ci_cx_ * db1) AS t11,
    sum(CASE WHEN policy_year = 1 THEN 0.5 * pow(1.035, -0.25) ELSE 1 END * ci_cx_ * db2) AS v11,
    sum(dx * db3) AS w11, sum(dx * ppp_flag) AS q11, sum(dx * expense) AS s11, sum(cx_ * db4) AS x11,
    sum(ci_cx_ * db5) AS y11,
    0.5 * max(CASE WHEN policy_year = 1 THEN ci_cx_ END) * pow(1.035, 0.25) AS t9
  FROM factors GROUP BY sex, ppp, age_buy)
