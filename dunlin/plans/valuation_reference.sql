-- Reference computation of the cash-value and reserve chain (DuckDB dialect), following
-- the pricing reference's CTEs; supplied_premiums is a view by name.
, cvbase AS (
  SELECT sex, ppp, age_buy, bpp, policy_year, age, ppp_flag, lx::DOUBLE AS lx, lx_d::DOUBLE AS lx_d,
         dx_d::DOUBLE AS dx_d, dx_ci::DOUBLE AS dx_ci, expense, db1, db2_factor, db3, db4
  FROM factors
  UNION ALL
  SELECT DISTINCT sex, ppp, age_buy, bpp, 0, NULL::INTEGER, NULL::INTEGER, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
         NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE
  FROM factors),
cv1 AS (
  SELECT *, dx_d / pow(1.055, age + 1) AS cx, dx_ci / pow(1.055, age + 1) AS ci_cx, lx / pow(1.055, age) AS dx
  FROM cvbase),
cv2 AS (
  SELECT *, cx * pow(1.055, 0.5) AS cx_, ci_cx * pow(1.055, 0.5) AS ci_cx_,
    sum(dx * db2_factor) OVER (PARTITION BY sex, ppp, age_buy ORDER BY policy_year DESC) / dx AS db2,
    sum(dx * ppp_flag) OVER (PARTITION BY sex, ppp, age_buy ORDER BY policy_year DESC
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) / dx * pow(1.055, 0.5) AS db5
  FROM cv1),
prem AS (SELECT sex, ppp::INTEGER AS ppp, age_buy::INTEGER AS age_buy, prem, prem::DOUBLE AS p FROM supplied_premiums),
cvcomp AS (
  SELECT sex, ppp, age_buy,
    sum(CASE WHEN policy_year = 1 THEN 0.5 * pow(1.055, -0.25) ELSE 1 END * ci_cx_ * db1) AS t11,
    sum(CASE WHEN policy_year = 1 THEN 0.5 * pow(1.055, -0.25) ELSE 1 END * ci_cx_ * db2) AS v11,
    sum(dx * db3) AS w11, sum(dx * ppp_flag) AS q11, sum(dx * expense) AS s11, sum(cx_ * db4) AS x11,
    sum(ci_cx_ * db5) AS y11, 0.5 * max(CASE WHEN policy_year = 1 THEN ci_cx_ END) * pow(1.055, 0.25) AS t9
  FROM cv2 WHERE policy_year >= 1 GROUP BY sex, ppp, age_buy),
cvprem AS (
  SELECT c.sex, c.ppp, c.age_buy, p.prem, p.p,
    (10000.0 * (t11 + v11 + w11) + p.p * (t9 + t9 + x11 + y11)) / nullif(q11 - s11, 0) AS prem_cv
  FROM cvcomp c JOIN prem p USING (sex, ppp, age_buy)),
pv AS (
  SELECT b.sex, b.ppp, b.age_buy, b.policy_year, b.db3,
    (ppp_flag - expense) * prem_cv AS np_,
    prem_cv * sum(dx * (ppp_flag - expense)) OVER w / dx AS pvnp,
    CASE WHEN policy_year = 1
      THEN (10000.0 * sum(ci_cx_ * db1) OVER ws + 0.5 * ci_cx_ * (p * pow(1.055, 0.25) + 10000.0 * db1 * pow(1.055, -0.25))) / dx
      ELSE 10000.0 * sum(ci_cx_ * db1) OVER w / dx END AS pvdb1,
    CASE WHEN policy_year = 1
      THEN (10000.0 * sum(ci_cx_ * db2) OVER ws + 0.5 * ci_cx_ * (p * pow(1.055, 0.25) + 10000.0 * db2 * pow(1.055, -0.25))) / dx
      ELSE 10000.0 * sum(ci_cx_ * db2) OVER w / dx END AS pvdb2,
    10000.0 * sum(dx * db3) OVER w / dx AS pvdb3,
    p * sum(cx_ * db4) OVER w / dx AS pvdb4,
    p * sum(ci_cx_ * db5) OVER w / dx AS pvdb5
  FROM cv2 b JOIN cvprem c USING (sex, ppp, age_buy)
  WINDOW w AS (PARTITION BY sex, ppp, age_buy ORDER BY policy_year DESC),
         ws AS (PARTITION BY sex, ppp, age_buy ORDER BY policy_year DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
cv3 AS (
  SELECT *,
    CASE WHEN policy_year = 0 THEN NULL ELSE lead(pvdb1 + pvdb2 + pvdb3 + pvdb4 + pvdb5 - pvnp) OVER y END AS pvr,
    CASE WHEN ppp = 1 OR policy_year >= least(20, ppp) THEN 1.0 ELSE 0.8 + 0.8 * policy_year / least(20, ppp) END AS rt,
    db3 * 10000.0 AS sur_ben
  FROM pv WINDOW y AS (PARTITION BY sex, ppp, age_buy ORDER BY policy_year)),
cv4 AS (
  SELECT *, np_ * lag(rt) OVER y AS np,
    rt * CASE WHEN pvr - lead(sur_ben) OVER y IS NULL THEN 0.0 ELSE greatest(pvr - lead(sur_ben) OVER y, 0.0) END AS cv_1b,
    lead(sur_ben) OVER y AS next_sur
  FROM cv3 WINDOW y AS (PARTITION BY sex, ppp, age_buy ORDER BY policy_year)),
cvsched AS (
  SELECT *, cv_1b + next_sur AS cv_1a,
    (np + lag(cv_1b) OVER y + cv_1b + next_sur) / 2 AS cv_2
  FROM cv4 WINDOW y AS (PARTITION BY sex, ppp, age_buy ORDER BY policy_year)),
rb AS (
  SELECT f.*, p.p,
    CASE WHEN policy_year = 1 THEN 0.5 * (10000.0 * db1 * pow(1.035, -0.25) + p.p * pow(1.035, 0.25)) ELSE 10000.0 * db1 END AS b1,
    CASE WHEN policy_year = 1 THEN 0.5 * (10000.0 * db2 * pow(1.035, -0.25) + p.p * pow(1.035, 0.25)) ELSE 10000.0 * db2 END AS b2,
    10000.0 * db3 AS b3, p.p * db4 AS b4, p.p * db5 AS b5
  FROM factors f JOIN prem p USING (sex, ppp, age_buy)),
rpv AS (
  SELECT *,
    sum(ci_cx_ * b1) OVER w / dx AS pvdb1, sum(ci_cx_ * b2) OVER w / dx AS pvdb2, sum(dx * b3) OVER w / dx AS pvdb3,
    sum(cx_ * b4) OVER w / dx AS pvdb4, sum(ci_cx_ * b5) OVER w / dx AS pvdb5
  FROM rb WINDOW w AS (PARTITION BY sex, ppp, age_buy ORDER BY policy_year DESC)),
mnp1 AS (
  SELECT *,
    max(CASE WHEN policy_year = 1 THEN (pvdb1 + pvdb2 + pvdb3 + pvdb4 + pvdb5) * dx END) OVER c
      / sum(dx * ppp_flag) OVER c AS prem_rsv,
    max(CASE WHEN policy_year = 1 THEN ((b1 + b2 + b5) * ci_cx_ + b3 * dx + b4 * cx_) / dx END) OVER c AS a1,
    max(CASE WHEN policy_year = 1 THEN dx END) OVER c AS dx1,
    sum(CASE WHEN policy_year >= 2 THEN dx * ppp_flag END) OVER c AS q2
  FROM rpv WINDOW c AS (PARTITION BY sex, ppp, age_buy)),
mnp2 AS (
  SELECT *, CASE WHEN ppp = 1 THEN prem_rsv ELSE a1 END AS alpha,
    CASE WHEN ppp = 1 THEN 0.0 ELSE prem_rsv + (prem_rsv - CASE WHEN ppp = 1 THEN prem_rsv ELSE a1 END) * dx1 / q2 END AS beta
  FROM mnp1),
mnp3 AS (
  SELECT *, CASE WHEN policy_year = 1 THEN alpha ELSE least(p, beta) END * ppp_flag AS np_r FROM mnp2),
mnp AS (
  SELECT *, sum(dx * np_r) OVER (PARTITION BY sex, ppp, age_buy ORDER BY policy_year DESC) / dx AS pvnp_r FROM mnp3),
rs1 AS (
  SELECT m.sex, m.ppp, m.age_buy, m.policy_year, m.np_r,
    m.pvdb1 + m.pvdb2 + m.pvdb3 + m.pvdb4 + m.pvdb5 - m.pvnp_r AS res, s.cv_1a, s.cv_1b, s.sur_ben, s.np
  FROM mnp m JOIN cvsched s USING (sex, ppp, age_buy, policy_year)),
rs2 AS (SELECT *, lead(res) OVER y AS rsv1 FROM rs1 WINDOW y AS (PARTITION BY sex, ppp, age_buy ORDER BY policy_year)),
rsched AS (
  SELECT *, lag(rsv1) OVER y AS rsv2,
    CASE WHEN rsv1 IS NULL THEN cv_1a WHEN cv_1a IS NULL THEN rsv1 ELSE greatest(rsv1, cv_1a) END AS rsv1_re,
    CASE WHEN lag(rsv1) OVER y IS NULL THEN lag(cv_1b) OVER y WHEN lag(cv_1b) OVER y IS NULL THEN lag(rsv1) OVER y
         ELSE greatest(lag(rsv1) OVER y, lag(cv_1b) OVER y) END AS rsv2_re
  FROM rs2 WINDOW y AS (PARTITION BY sex, ppp, age_buy ORDER BY policy_year))
