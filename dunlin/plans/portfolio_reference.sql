-- Reference computation of the monthly valuation and KPIs (DuckDB dialect), following the
-- valuation reference's CTEs; policy_holders, policies and claims are views by name.
-- mb(a, b): whole months plus day difference / 31, no fraction when the days are equal
-- or both dates are month ends.
, product AS (
  SELECT sex, ppp, age_buy, policy_year, cv_1a, cv_1b, sur_ben, np, coalesce(rsv2_re, 0.0) AS rsv2_re,
         round(rsv1_re)::DECIMAL(17,0) AS rsv1_re, round(np_r)::DECIMAL(12,0) AS np_
  FROM rsched),
params AS (SELECT DATE '{month}-01' AS d, DATE '{month}-01' - INTERVAL 1 MONTH AS d_last),
pol AS (
  SELECT p.pol_no, p.user_id, TRY_CAST(trim(p.ppp) AS INTEGER) AS ppp, p.age_buy, p.buy_datetime,
         p.insur_code, p.insur_name, TRY_CAST(trim(p.buy_datetime) AS DATE) AS buy,
         TRY_CAST(trim(p.elapse_date) AS DATE) AS lapse
  FROM policies p),
months AS (SELECT d AS day, strftime(d, '%Y-%m') AS month FROM params
           UNION ALL SELECT d_last::DATE, strftime(d_last, '%Y-%m') FROM params),
valued_all AS (
  SELECT m.month, m.day, p.*, h.sex, h.direction,
    CASE WHEN date_trunc('month', p.buy) = m.day THEN 0 ELSE 1 END AS not_new,
    ceil((12 * (year(m.day) - year(p.buy)) + (month(m.day) - month(p.buy))
      + CASE WHEN day(m.day) = day(p.buy) OR (m.day = last_day(m.day) AND p.buy = last_day(p.buy)) THEN 0
             ELSE (day(m.day) - day(p.buy)) / 31.0 END) / 12.0)::INTEGER AS y
  FROM months m CROSS JOIN pol p JOIN policy_holders h ON h.user_id = p.user_id),
valuation AS (
  SELECT v.pol_no, v.user_id, v.sex, v.age_buy, v.ppp, v.y AS policy_year, v.buy_datetime, v.insur_code,
         v.insur_name, v.direction, pr.cv_1a, pr.cv_1b, pr.sur_ben, pr.np, pr.rsv1_re, pr.rsv2_re, pr.np_,
         s.prem::DECIMAL(14,6) AS prem_std,
         CASE WHEN v.y <= v.ppp AND month(v.day) = month(v.buy) THEN s.prem ELSE 0 END::DECIMAL(14,6) AS prem_thismonth,
         v.month, v.day, v.buy, v.lapse
  FROM valued_all v
  JOIN product pr ON pr.sex = v.sex AND pr.ppp = v.ppp AND pr.age_buy = v.age_buy AND pr.policy_year = v.y
  JOIN supplied_premiums s ON s.sex = v.sex AND s.ppp = v.ppp AND s.age_buy = v.age_buy),
this_month AS (SELECT * FROM valuation WHERE month = '{month}'),
new_business AS (
  SELECT v.insur_code, v.insur_name, s.prem AS p
  FROM valued_all v
  JOIN product pr ON pr.sex = v.sex AND pr.ppp = v.ppp AND pr.age_buy = v.age_buy AND pr.policy_year = 1
  JOIN supplied_premiums s ON s.sex = v.sex AND s.ppp = v.ppp AND s.age_buy = v.age_buy
  WHERE v.month = '{month}' AND v.not_new = 0),
paid AS (
  SELECT t.*, CASE
    WHEN policy_year <= ppp AND (lapse IS NULL OR lapse >= day) THEN policy_year
    WHEN policy_year > ppp AND (lapse IS NULL OR lapse > buy + to_years(ppp)) THEN ppp
    WHEN lapse < buy + to_years(ppp) THEN ceil((12 * (year(lapse) - year(buy)) + (month(lapse) - month(buy))
      + CASE WHEN day(lapse) = day(buy) OR (lapse = last_day(lapse) AND buy = last_day(buy)) THEN 0
             ELSE (day(lapse) - day(buy)) / 31.0 END) / 12.0)::INTEGER END AS k
  FROM this_month t),
claims_joined AS (
  SELECT t.insur_code, t.insur_name, c.pol_no AS claim_pol, c.claim_item,
    ceil((12 * (year(TRY_CAST(trim(c.claim_date) AS DATE)) - year(TRY_CAST(trim(h.birthday) AS DATE)))
      + (month(TRY_CAST(trim(c.claim_date) AS DATE)) - month(TRY_CAST(trim(h.birthday) AS DATE)))
      + CASE WHEN day(TRY_CAST(trim(c.claim_date) AS DATE)) = day(TRY_CAST(trim(h.birthday) AS DATE))
               OR (TRY_CAST(trim(c.claim_date) AS DATE) = last_day(TRY_CAST(trim(c.claim_date) AS DATE))
                   AND TRY_CAST(trim(h.birthday) AS DATE) = last_day(TRY_CAST(trim(h.birthday) AS DATE))) THEN 0
             ELSE (day(TRY_CAST(trim(c.claim_date) AS DATE)) - day(TRY_CAST(trim(h.birthday) AS DATE))) / 31.0 END)
      / 12.0)::INTEGER AS age
  FROM this_month t JOIN policy_holders h ON h.user_id = t.user_id LEFT JOIN claims c ON c.pol_no = t.pol_no),
incidence AS (
  SELECT insur_code, insur_name, age,
    count(*) FILTER (WHERE claim_item LIKE '%sgbxj%') AS sg_cnt,
    count(*) FILTER (WHERE claim_item LIKE '%scbxj%') AS sc_cnt,
    count(claim_pol) AS cnt
  FROM claims_joined GROUP BY insur_code, insur_name, age)
