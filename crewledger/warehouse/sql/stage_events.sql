SELECT *,
       event_type = 'term_voluntary' AS is_voluntary_term,
       event_type = 'term_involuntary' AS is_involuntary_term,
       event_type IN ('term_voluntary', 'term_involuntary') AS is_any_term,
       event_type = 'hire' AS is_hire
FROM workforce_events
