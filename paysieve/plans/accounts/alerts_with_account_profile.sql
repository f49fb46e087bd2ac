-- uses: unified_alerts, account_profile_merge
SELECT a.rule_name, a.alerted_account, a.related_account, a.period_start, a.payment_currency, a.total_amount,
  own.record_id, own.segment, own.risk_rating, related.risk_rating AS related_risk_rating
FROM unified_alerts a
ASOF LEFT JOIN account_profile_merge own ON own.account = a.alerted_account AND a.period_end >= own.valid_from
ASOF LEFT JOIN account_profile_merge related ON related.account = a.related_account
  AND a.period_end >= related.valid_from
