-- uses: tested_groups
SELECT rule_name || '_' || if(on_pair, related_account || '_', '') || alerted_account || '_' || period_start || '_'
    || replace(payment_currency, ' ', '_') AS alert_id,
  rule_name, alerted_account, related_account, period_start, period_start + 6 AS period_end, payment_currency,
  transaction_count,
  if(on_pair, NULL, spread) AS distinct_senders,
  if(on_pair, spread, NULL) AS active_days,
  if(on_pair, span, NULL) AS activity_span_hours,
  COLUMNS('_amount$|_datetime$'),
  if(on_pair, 'Operações fragmentadas e recorrentes entre o mesmo par durante a semana',
    'Recebimento semanal fragmentado de múltiplos remetentes') AS alert_reason
FROM (SELECT *, rule_name = 'SMURFING' AS on_pair FROM tested_groups WHERE failures IS NULL)
