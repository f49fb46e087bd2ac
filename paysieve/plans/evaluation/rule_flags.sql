-- uses: verdicts
SELECT rule_name, is_laundering, flag AS is_alerted FROM verdicts
