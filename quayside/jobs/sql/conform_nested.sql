WITH grammar AS (
    SELECT *, '[ \t\r\n]*' AS gap,
           gap || '(null|-?(0|[1-9][0-9]*))' || gap AS item,
           gap || '"([^"\\\x00-\x1f]|\\.)*"' || gap || ':' || item AS member
    FROM landing_rows
),
parsed AS (
    SELECT record_id, scores AS scores_text, attrs AS attrs_text,
           CASE WHEN regexp_full_match(
                    scores, concat(gap, '\[(', gap, '|', item, '(,', item, ')*)\]', gap))
                THEN TRY_CAST(scores AS JSON) ->> '$[*]' END AS items,
           CASE WHEN regexp_full_match(
                    attrs, concat(gap, '\{(', gap, '|', member, '(,', member, ')*)\}', gap))
                THEN TRY_CAST(attrs AS JSON) END AS members
    FROM grammar
),
typed AS (
    SELECT *, json_keys(members) AS member_names,
           [TRY_CAST(it AS INTEGER) FOR it IN items] AS numbers,
           [TRY_CAST(it AS BIGINT) FOR it IN (members ->> '$.*')] AS member_values
    FROM parsed
),
accepted AS (
    SELECT *, if(list_count(numbers) = list_count(items), numbers, NULL) AS scores,
           CASE WHEN list_count(member_values) = list_count(members ->> '$.*')
                 AND list_unique(member_names) = len(member_names)
                THEN list_grade_up(member_names) END AS key_order
    FROM typed
)
SELECT record_id, scores,
       list_select(member_names, key_order) AS attr_keys,
       list_select(member_values, key_order) AS attr_values,
       if(scores_text IS NOT NULL AND scores IS NULL, ['scores'], [])
           || if(attrs_text IS NOT NULL AND key_order IS NULL, ['attrs'], []) AS refused
FROM accepted
