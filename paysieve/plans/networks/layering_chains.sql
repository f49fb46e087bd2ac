-- uses: pass_through_payments
WITH RECURSIVE links AS (
  SELECT
    {'sender': from_account, 'receiver': account, 'currency': payment_currency, 'moment': in_datetime,
      'amount': in_amount}
      AS source,
    {'sender': account, 'receiver': to_account, 'currency': payment_currency, 'moment': out_datetime,
      'amount': out_amount}
      AS onward
  FROM pass_through_payments
), chains AS (
  SELECT source AS head, onward AS tail, 2::BIGINT AS hops FROM links WHERE source NOT IN (SELECT onward FROM links)
  UNION ALL SELECT head, onward, hops + 1 FROM chains JOIN links ON source = tail
)
SELECT head.sender AS origin_account, tail.sender AS last_sender_account, tail.receiver AS final_account,
  tail.currency AS payment_currency, hops, head.moment AS first_datetime, tail.moment AS last_datetime,
  head.amount AS first_amount, tail.amount AS last_amount, tail.receiver = head.sender AS returns_to_origin
FROM chains WHERE hops >= 3 AND tail NOT IN (SELECT source FROM links)
