"""Reference SQL (DuckDB dialect) stating what the core jobs return.

The statements run over the raw tables registered as views under their own
names and serve as an independent check of the DataFrame jobs in tests.
They share one chain of common table expressions for cleansing.
"""

# Characters stripped as white space, as in umzug.functions.text.
_WS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
       r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
_NWS = "[^" + _WS[1:]


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _blank(c: str) -> str:
    return f"CASE WHEN {_strip(c)} = '' THEN NULL ELSE {c} END AS {c}"


def _key(expr: str) -> str:
    return f"nullif(lower({_strip(expr)}), '')"


def _recode(expr: str) -> str:
    return (f"CASE WHEN {expr} IN ('m', 'männl.', 'männlich', 'mannlich') THEN 'männlich' "
            f"WHEN {expr} IN ('w', 'weibl.', 'weiblich') THEN 'weiblich' "
            f"WHEN {expr} IN ('nb', 'nonbinary', 'non-binary') THEN 'nonbinary' "
            f"WHEN {expr} IN ('', 'none', 'null') THEN NULL ELSE {expr} END")


_TWO_TOKENS = f"^([^\\n]*{_NWS}){_WS}+({_NWS}+)$"
_HOBBY = f"^([^\\n]+?){_WS}*%([0-9]+)%$"

SHEET_CTES = f"""
sheet AS (
  SELECT src_file, row_num, {', '.join(_blank(c) for c in
      ['name', 'address', 'phone', 'hobbies', 'email', 'gender', 'interested_in', 'birthdate'])}
  FROM profile_sheet
),
split AS (
  SELECT *, string_split(name, ',') AS np, string_split(address, ',') AS ap,
         {_strip('birthdate')} AS bd, lower({_strip('gender')}) AS g,
         lower({_strip('interested_in')}) AS ii
  FROM sheet
),
cleansed AS (
  SELECT src_file, row_num, hobbies, interested_in, email AS raw_email,
    {_key('email')} AS email,
    CASE WHEN len(np) >= 2 THEN nullif({_strip('np[1]')}, '') ELSE nullif({_strip('name')}, '') END AS last_name,
    CASE WHEN len(np) >= 2 THEN nullif({_strip('np[2]')}, '') END AS first_name,
    CASE WHEN regexp_full_match(bd, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
         THEN CAST(try_strptime(bd, '%d.%m.%Y') AS DATE) END AS birthdate,
    nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone,
    nullif(CASE WHEN regexp_matches({_strip('ap[1]')}, '{_TWO_TOKENS}')
                THEN regexp_extract({_strip('ap[1]')}, '{_TWO_TOKENS}', 1) ELSE {_strip('ap[1]')} END, '') AS street,
    nullif(CASE WHEN regexp_matches({_strip('ap[1]')}, '{_TWO_TOKENS}')
                THEN regexp_extract({_strip('ap[1]')}, '{_TWO_TOKENS}', 2) END, '') AS house_number,
    CASE WHEN regexp_full_match({_strip('ap[2]')}, '[0-9]{{4,5}}') THEN {_strip('ap[2]')} END AS postcode,
    nullif({_strip('ap[3]')}, '') AS city,
    {_recode('g')} AS gender,
    CASE WHEN ii IS NULL OR ii IN ('', 'none', 'null') THEN []::VARCHAR[]
         WHEN ii IN ('mw', 'männlich/weiblich', 'männlich weiblich') THEN ['männlich', 'weiblich']
         ELSE [{_recode('ii')}] END AS interests
  FROM split
),
parts AS (
  SELECT src_file, row_num, email, generate_subscripts(p, 1) AS pos, unnest(p) AS part
  FROM (SELECT src_file, row_num, email,
               list_filter(list_transform(string_split(hobbies, ';'), lambda x: {_strip('x')}), lambda x: x <> '') AS p
        FROM cleansed WHERE hobbies IS NOT NULL)
),
scores AS (
  SELECT src_file, row_num, email, CAST(pos AS INTEGER) AS pos,
         {_strip(f"regexp_extract(part, '{_HOBBY}', 1)")} AS hobby,
         TRY_CAST(regexp_extract(part, '{_HOBBY}', 2) AS INTEGER) AS score,
         regexp_extract(part, '{_HOBBY}', 2) AS digits
  FROM parts WHERE regexp_matches(part, '{_HOBBY}')
),
row_flags AS (
  SELECT src_file, row_num,
         bool_or(length(hobby) > 100) AS long_hobby,
         bool_or(score > 100 OR score IS NULL) AS bad_score
  FROM scores GROUP BY src_file, row_num
),
assessed AS (
  SELECT c.*, list_sort(list_filter([
      CASE WHEN length(c.email) > 320 THEN 'email_too_long' END,
      CASE WHEN c.raw_email IS NULL THEN 'missing_email' END,
      CASE WHEN length(c.phone) > 30 THEN 'phone_too_long' END,
      CASE WHEN coalesce(f.bad_score, false) THEN 'score_range' END,
      CASE WHEN length(c.last_name) > 100 OR length(c.first_name) > 100 OR length(c.street) > 100
             OR length(c.house_number) > 100 OR length(c.city) > 100 OR length(c.gender) > 100
             OR coalesce(f.long_hobby, false)
             OR len(list_filter(c.interests, lambda x: length(x) > 100)) > 0 THEN 'value_too_long' END
    ], lambda x: x IS NOT NULL)) AS rules
  FROM cleansed c LEFT JOIN row_flags f USING (src_file, row_num)
),
accepted AS (SELECT * FROM assessed WHERE len(rules) = 0)
"""

_ATTRS = ["last_name", "first_name", "birthdate", "phone", "street", "house_number", "postcode", "city", "gender"]

CLEANSED_PROFILE_ROWS_SQL = f"""
WITH {SHEET_CTES}
SELECT src_file, row_num, email, last_name, first_name, birthdate, phone, street, house_number,
       postcode, city, gender
FROM cleansed
"""

QUARANTINED_SHEET_ROWS_SQL = f"""
WITH {SHEET_CTES}
SELECT src_file, row_num, rules FROM assessed WHERE len(rules) > 0
"""

SHEET_USERS_SQL = f"""
WITH {SHEET_CTES}
SELECT email, {', '.join(f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN (src_file, row_num) END) AS {c}" for c in _ATTRS)}
FROM accepted GROUP BY email
"""

SHEET_INTEREST_PAIRS_SQL = f"""
WITH {SHEET_CTES}
SELECT DISTINCT email, gender FROM (SELECT email, unnest(interests) AS gender FROM accepted)
WHERE gender IS NOT NULL
"""

HOBBY_PREFERENCES_SQL = f"""
WITH {SHEET_CTES}
SELECT s.email, s.hobby, arg_min({{'score': s.score}}, (s.src_file, s.row_num, s.pos)).score AS score
FROM scores s JOIN accepted a USING (src_file, row_num)
GROUP BY s.email, s.hobby
"""


def _xml_text(expr: str) -> str:
    """Decode the five predefined XML entities."""
    return (f"replace(replace(replace(replace(replace({expr}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
            f"'&apos;', ''''), '&amp;', '&')")


XML_CTES = f"""
xml_raw AS (
  SELECT DISTINCT ON (src_file, elem_pos) src_file, elem_pos, fragment FROM hobby_xml
),
xml_users AS (
  SELECT src_file, elem_pos,
    {_key(_xml_text("regexp_extract(fragment, '<email>([^<]*)</email>', 1)"))} AS email,
    nullif({_strip(_xml_text("regexp_extract(fragment, '<name>([^<]*)</name>', 1)"))}, '') AS name,
    list_transform(regexp_extract_all(regexp_extract(fragment, '(?s)<hobbies>(.*?)</hobbies>', 1),
                                      '<hobby>([^<]*)</hobby>|<hobby/>', 1), lambda h: coalesce({_xml_text('h')}, '')) AS hobbies
  FROM xml_raw
),
xml_slots AS (
  SELECT src_file, elem_pos, CAST(slot AS INTEGER) AS slot, email, hobby FROM (
    SELECT src_file, elem_pos, email, generate_subscripts(h, 1) AS slot, {_strip('unnest(h)')} AS hobby
    FROM (SELECT src_file, elem_pos, email, hobbies[1:5] AS h FROM xml_users))
  WHERE hobby <> ''
),
xml_people AS (
  SELECT src_file, elem_pos, email, string_split(name, ',') AS np, name FROM xml_users WHERE email IS NOT NULL
),
people AS (
  SELECT email, (0, src_file, row_num) AS ord, last_name, first_name, birthdate, phone, street, house_number,
         postcode, city, gender FROM accepted
  UNION ALL
  SELECT email, (1, src_file, elem_pos) AS ord,
    CASE WHEN len(np) >= 2 THEN nullif({_strip('np[1]')}, '') ELSE nullif({_strip('name')}, '') END,
    CASE WHEN len(np) >= 2 THEN nullif({_strip('np[2]')}, '') END,
    NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM xml_people
),
users AS (
  SELECT email, {', '.join(f"arg_max({c}, CASE WHEN {c} IS NOT NULL THEN ord END) AS {c}" for c in _ATTRS)}
  FROM people GROUP BY email
),
user_hobbies AS (SELECT DISTINCT email, hobby FROM xml_slots WHERE email IS NOT NULL)
"""

_ALL = f"WITH {SHEET_CTES}, {XML_CTES}"

XML_HOBBY_SLOTS_SQL = f"{_ALL} SELECT src_file, elem_pos, slot, email, hobby FROM xml_slots"

USERS_SQL = f"""{_ALL} SELECT email, last_name, first_name, birthdate, phone, street, house_number, postcode,
city, gender FROM users"""

USERS_PER_GENDER_SQL = f"{_ALL} SELECT gender, count(*) AS users FROM users GROUP BY gender"

USERS_PER_CITY_SQL = f"{_ALL} SELECT city, count(*) AS users FROM users GROUP BY city"

USER_HOBBIES_SQL = f"{_ALL} SELECT email, hobby FROM user_hobbies"

HOBBIES_PER_USER_SQL = f"""{_ALL} SELECT email, count(*) AS hobby_count FROM user_hobbies
WHERE email IN (SELECT email FROM users) GROUP BY email"""

SHARED_PHONE_NUMBERS_SQL = f"""{_ALL} SELECT phone, count(*) AS users, list_sort(list(email)) AS emails
FROM users WHERE phone IS NOT NULL GROUP BY phone HAVING count(*) >= 2"""

DUPLICATE_EMAILS_SQL = f"""{_ALL} SELECT email, count(*) AS rows, count(DISTINCT raw_email) AS spellings
FROM accepted GROUP BY email HAVING count(*) > 1"""

MULTI_INTEREST_USERS_SQL = f"""{_ALL} SELECT email, count(DISTINCT gender) AS interests,
array_to_string(list_sort(list(DISTINCT gender)), ', ') AS labels
FROM (SELECT email, unnest(interests) AS gender FROM accepted) WHERE gender IS NOT NULL
GROUP BY email HAVING count(DISTINCT gender) >= 2"""

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _ts(expr: str) -> str:
    s = _strip(expr)
    return (f"CASE WHEN regexp_matches({s}, '{_TIME}') "
            f"THEN try_strptime(replace({s}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


def _bad_time(expr: str) -> str:
    return f"coalesce({_strip(expr)} <> '' AND ({_ts(expr)}) IS NULL, false)"


DOC_CTES = f"""
doc_likes AS (
  SELECT doc_id, CAST(pos AS INTEGER) AS pos, {_key('doc_id')} AS liker_key, {_key('l.liked_email')} AS liked_key,
         l.status AS status, {_ts('l.timestamp')} AS ts,
         list_sort(list_filter([CASE WHEN {_bad_time('l.timestamp')} THEN 'bad_time' END,
                                CASE WHEN {_key('l.liked_email')} = {_key('doc_id')} THEN 'self_like' END,
                                CASE WHEN length(l.status) > 100 THEN 'value_too_long' END],
                               lambda x: x IS NOT NULL)) AS rules
  FROM (SELECT _id AS doc_id, generate_subscripts(likes, 1) AS pos, unnest(likes) AS l FROM user_docs)
),
doc_messages AS (
  SELECT doc_id, CAST(pos AS INTEGER) AS pos, {_key('doc_id')} AS sender_key,
         {_key('m.receiver_email')} AS receiver_key, m.conversation_id AS conversation_id,
         m.message AS content, {_ts('m.timestamp')} AS ts, {_bad_time('m.timestamp')} AS bad
  FROM (SELECT _id AS doc_id, generate_subscripts(messages, 1) AS pos, unnest(messages) AS m FROM user_docs)
),
known_messages AS (
  SELECT * FROM doc_messages WHERE NOT bad
    AND sender_key IN (SELECT email FROM users) AND receiver_key IN (SELECT email FROM users)
)
"""

_DOCS = f"WITH {SHEET_CTES}, {XML_CTES}, {DOC_CTES}"

DOCUMENT_LIKES_SQL = f"{_DOCS} SELECT doc_id, pos, liker_key, liked_key, status, ts FROM doc_likes"

QUARANTINED_LIKES_SQL = f"{_DOCS} SELECT doc_id, 'like' AS kind, pos, rules FROM doc_likes WHERE len(rules) > 0"

LIKES_SQL = f"""{_DOCS}
SELECT liker_email, liked_email, first.status AS status, first.ts AS ts FROM (
  SELECT liker_key AS liker_email, liked_key AS liked_email,
         arg_min({{'status': status, 'ts': ts}}, (doc_id, pos)) AS first
  FROM (SELECT * FROM doc_likes WHERE len(rules) = 0
          AND liker_key IN (SELECT email FROM users) AND liked_key IN (SELECT email FROM users))
  GROUP BY liker_key, liked_key)
"""

MESSAGES_SQL = f"""{_DOCS}
SELECT first.doc_id, first.pos, sender_email, receiver_email, conversation_id, first.content, ts FROM (
  SELECT sender_key AS sender_email, receiver_key AS receiver_email, conversation_id, ts,
         arg_min({{'doc_id': doc_id, 'pos': pos, 'content': content}}, (doc_id, pos)) AS first
  FROM known_messages WHERE conversation_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY sender_key, receiver_key, conversation_id, ts)
UNION ALL
SELECT doc_id, pos, sender_key, receiver_key, conversation_id, content, ts
FROM known_messages WHERE conversation_id IS NULL OR ts IS NULL
"""

EDGE_CTES = f"""
likes_t AS (
  SELECT liker_email, liked_email, first.status AS status, first.ts AS ts FROM (
    SELECT liker_key AS liker_email, liked_key AS liked_email,
           arg_min({{'status': status, 'ts': ts}}, (doc_id, pos)) AS first
    FROM (SELECT * FROM doc_likes WHERE len(rules) = 0
            AND liker_key IN (SELECT email FROM users) AND liked_key IN (SELECT email FROM users))
    GROUP BY liker_key, liked_key)
),
messages_t AS (
  SELECT first.doc_id AS doc_id, first.pos AS pos, sender_email, receiver_email, conversation_id,
         first.content AS content, ts FROM (
    SELECT sender_key AS sender_email, receiver_key AS receiver_email, conversation_id, ts,
           arg_min({{'doc_id': doc_id, 'pos': pos, 'content': content}}, (doc_id, pos)) AS first
    FROM known_messages WHERE conversation_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY sender_key, receiver_key, conversation_id, ts)
  UNION ALL
  SELECT doc_id, pos, sender_key, receiver_key, conversation_id, content, ts
  FROM known_messages WHERE conversation_id IS NULL OR ts IS NULL
),
user_prefs AS (
  SELECT s.email, s.hobby, arg_min({{'score': s.score}}, (s.src_file, s.row_num, s.pos)).score AS score
  FROM scores s JOIN accepted a USING (src_file, row_num) GROUP BY s.email, s.hobby
)
"""

_EDGES = f"{_DOCS}, {EDGE_CTES}"

LIKE_STATUS_BY_MONTH_SQL = f"""{_EDGES}
SELECT CAST(date_trunc('month', ts) AS DATE) AS month, status, count(*) AS likes FROM likes_t GROUP BY 1, 2"""

DAILY_MESSAGE_VOLUME_SQL = f"""{_EDGES}
SELECT CAST(ts AS DATE) AS day, count(*) AS messages, count(DISTINCT sender_email) AS senders
FROM messages_t GROUP BY 1"""

CONVERSATION_SUMMARY_SQL = f"""{_EDGES}
SELECT conversation_id,
       list_sort(list_distinct(list_filter(flatten(list([sender_email, receiver_email])), lambda x: x IS NOT NULL)))
         AS participants,
       count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts
FROM messages_t WHERE conversation_id IS NOT NULL GROUP BY conversation_id"""

TOP_LIKED_USERS_SQL = f"""{_EDGES}
SELECT CAST(row_number() OVER (ORDER BY n DESC, liked_email) AS INTEGER) AS rank, liked_email AS email,
       n AS likes_received
FROM (SELECT liked_email, count(*) AS n FROM likes_t GROUP BY liked_email)
QUALIFY rank <= 10"""

INACTIVE_USERS_SQL = f"""{_EDGES}
SELECT email FROM users WHERE email NOT IN (SELECT liker_email FROM likes_t)
  AND email NOT IN (SELECT sender_email FROM messages_t WHERE sender_email IS NOT NULL)"""

MUTUAL_LIKES_SQL = f"""{_EDGES}
SELECT a.liker_email AS email_1, a.liked_email AS email_2, a.status AS status_1_to_2, b.status AS status_2_to_1
FROM likes_t a JOIN likes_t b ON a.liker_email = b.liked_email AND a.liked_email = b.liker_email
WHERE a.liker_email < a.liked_email"""

LIKE_HOBBY_COMPATIBILITY_SQL = f"""{_EDGES}
SELECT l.liker_email, l.liked_email, count(p.score) AS shared, coalesce(sum(p.score), 0) AS compatibility
FROM likes_t l
LEFT JOIN user_hobbies h ON h.email = l.liked_email
LEFT JOIN user_prefs p ON p.email = l.liker_email AND p.hobby = h.hobby
GROUP BY l.liker_email, l.liked_email"""

COUNT_OVERVIEW_SQL = f"""{_EDGES}, hobby_names AS (
  SELECT hobby FROM scores s JOIN accepted a USING (src_file, row_num)
  UNION SELECT hobby FROM xml_slots WHERE email IS NOT NULL)
SELECT (SELECT count(*) FROM users) AS users, (SELECT count(*) FROM hobby_names) AS hobbies,
       (SELECT count(*) FROM likes_t) AS likes, (SELECT count(*) FROM messages_t) AS messages"""

AGE_BY_GENDER_SQL = f"""{_EDGES}
SELECT gender, count(*) AS users, avg(age) AS avg_age, CAST(min(age) AS INTEGER) AS min_age,
       CAST(max(age) AS INTEGER) AS max_age
FROM (SELECT gender, date_part('year', age(DATE '2025-01-01', birthdate)) AS age FROM users
      WHERE birthdate IS NOT NULL) GROUP BY gender"""

HOBBY_POPULARITY_SQL = f"""{_EDGES}, hobby_names AS (
  SELECT hobby FROM scores s JOIN accepted a USING (src_file, row_num)
  UNION SELECT hobby FROM xml_slots WHERE email IS NOT NULL)
SELECT n.hobby, (SELECT count(*) FROM user_hobbies h WHERE h.hobby = n.hobby) AS owners,
       (SELECT count(*) FROM user_prefs p WHERE p.hobby = n.hobby) AS raters,
       (SELECT avg(score) FROM user_prefs p WHERE p.hobby = n.hobby) AS avg_score
FROM hobby_names n"""

SELF_LIKES_SQL = f"""{_EDGES}
SELECT doc_id, pos, liker_key FROM doc_likes WHERE liked_key = liker_key"""

MESSAGE_KEY_DUPLICATES_SQL = f"""{_EDGES}
SELECT sender_key, receiver_key, conversation_id, ts, count(*) AS copies,
       count(DISTINCT content) + max(CASE WHEN content IS NULL THEN 1 ELSE 0 END) AS contents
FROM doc_messages WHERE sender_key IS NOT NULL AND receiver_key IS NOT NULL AND conversation_id IS NOT NULL
  AND ts IS NOT NULL
GROUP BY sender_key, receiver_key, conversation_id, ts HAVING count(*) >= 2"""

MESSAGES_BY_SENDER_SQL = f"""{_EDGES}
SELECT doc_id, pos, sender_email AS sender, receiver_email AS receiver, content, ts FROM messages_t
WHERE sender_email ILIKE 'hallo.team%@%' AND receiver_email IS NOT NULL"""

LIKES_BY_USER_SQL = f"""{_EDGES}
SELECT liker_email AS liker, liked_email AS liked, status, ts FROM likes_t WHERE liker_email ILIKE 'mia.%@%'"""

SCORE_RANGE_SQL = f"""{_ALL}
SELECT src_file, row_num, pos, hobby, score FROM scores WHERE score > 100 OR score < -100"""

POSTCODE_CITY_SQL = f"""{_ALL}
SELECT postcode, list_sort(list(DISTINCT city)) AS cities, count(*) AS rows FROM accepted
WHERE postcode IS NOT NULL AND city IS NOT NULL GROUP BY postcode HAVING count(DISTINCT city) >= 2"""

CONFLICTING_ATTRIBUTES_SQL = f"""{_ALL}
SELECT email, column_name, count(DISTINCT value) AS "values" FROM (
  UNPIVOT (SELECT email, last_name, first_name, CAST(birthdate AS VARCHAR) AS birthdate, phone, street,
                  house_number, postcode, city, gender FROM accepted)
  ON last_name, first_name, birthdate, phone, street, house_number, postcode, city, gender
  INTO NAME column_name VALUE value)
WHERE value IS NOT NULL GROUP BY email, column_name HAVING count(DISTINCT value) >= 2"""

PROFILE_PICTURES_SQL = f"""
SELECT {_key('owner_email')} AS owner_key, count(*) AS uploads, list_sort(list(upload_id)) AS upload_ids
FROM photo_uploads WHERE kind = 'profile' GROUP BY 1 HAVING count(*) >= 2"""

PICTURE_CONTENT_SQL = f"""
SELECT upload_id, owner_email, kind FROM photo_uploads
WHERE content IS NULL AND (link IS NULL OR {_strip('link')} = '')"""

ORPHAN_REFERENCES_SQL = f"""{_ALL}
SELECT * FROM (
  SELECT 'photo_uploads' AS source, CAST(upload_id AS VARCHAR) AS ref, owner_email AS raw_email FROM photo_uploads
  UNION ALL SELECT 'account_requests', CAST(request_id AS VARCHAR), email FROM account_requests
  UNION ALL SELECT 'user_docs', _id, _id FROM user_docs)
WHERE {_key('raw_email')} IS NULL OR {_key('raw_email')} NOT IN (SELECT email FROM users)"""

SOURCE_COVERAGE_SQL = f"""{_ALL}, keys AS (
  SELECT email, 1 AS s, 0 AS x, 0 AS d FROM accepted
  UNION ALL SELECT email, 0, 1, 0 FROM xml_people
  UNION ALL SELECT {_key('_id')}, 0, 0, 1 FROM user_docs)
SELECT in_sheet, in_xml, in_docs, count(*) AS people FROM (
  SELECT email, max(s) = 1 AS in_sheet, max(x) = 1 AS in_xml, max(d) = 1 AS in_docs FROM keys
  WHERE email IS NOT NULL GROUP BY email) GROUP BY ALL"""

PROBABLE_DUPLICATE_PEOPLE_SQL = f"""{_ALL}
SELECT lower(last_name) AS last_name, lower(first_name) AS first_name, birthdate, list_sort(list(email)) AS emails
FROM users WHERE last_name IS NOT NULL AND first_name IS NOT NULL AND birthdate IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2"""

HOBBY_NAME_VARIANTS_SQL = f"""{_ALL}, hobby_names AS (
  SELECT hobby FROM scores s JOIN accepted a USING (src_file, row_num)
  UNION SELECT hobby FROM xml_slots WHERE email IS NOT NULL)
SELECT lower(hobby) AS name_lower, list_sort(list(hobby)) AS names FROM hobby_names
GROUP BY 1 HAVING count(*) >= 2"""

USER_HOBBY_SCORES_SQL = f"""{_EDGES}
SELECT h.email, h.hobby, p.score FROM user_hobbies h
LEFT JOIN user_prefs p ON p.email = h.email AND p.hobby = h.hobby WHERE h.email ILIKE 'mia.%@%'"""

FIND_USERS_SQL = f"""{_ALL}
SELECT email, last_name, first_name, birthdate, phone, street, house_number, postcode, city, gender
FROM users WHERE email ILIKE 'mia.%@%'"""

DOCUMENT_MESSAGES_SQL = f"""{_DOCS}
SELECT doc_id, pos, sender_key, receiver_key, conversation_id, content, ts FROM doc_messages"""

FRIEND_LISTS_SQL = f"""
SELECT _id AS doc_id, CAST(generate_subscripts(friends, 1) AS INTEGER) AS pos, {_key('_id')} AS owner_key,
       {_key('unnest(friends)')} AS friend_key
FROM user_docs"""

SKIPPED_EDGES_SQL = f"""{_EDGES}, owners AS (
  SELECT _id, likes, messages, {_key('_id')} AS owner_key FROM user_docs)
SELECT 'likes' AS kind, _id AS doc_id, 0 AS pos, _id AS raw_email, 'liker fehlt' AS reason FROM owners
WHERE (owner_key IS NULL OR owner_key NOT IN (SELECT email FROM users)) AND len(likes) > 0
UNION ALL
SELECT 'messages', _id, 0, _id, 'sender fehlt' FROM owners
WHERE (owner_key IS NULL OR owner_key NOT IN (SELECT email FROM users)) AND len(messages) > 0
UNION ALL
SELECT 'likes', doc_id, pos, l.liked_email, 'liked fehlt' FROM (
  SELECT _id AS doc_id, CAST(generate_subscripts(likes, 1) AS INTEGER) AS pos, unnest(likes) AS l FROM user_docs)
WHERE {_key('doc_id')} IN (SELECT email FROM users)
  AND ({_key('l.liked_email')} IS NULL OR {_key('l.liked_email')} NOT IN (SELECT email FROM users))
UNION ALL
SELECT 'messages', doc_id, pos, m.receiver_email, 'empfänger fehlt' FROM (
  SELECT _id AS doc_id, CAST(generate_subscripts(messages, 1) AS INTEGER) AS pos, unnest(messages) AS m
  FROM user_docs)
WHERE {_key('doc_id')} IN (SELECT email FROM users)
  AND ({_key('m.receiver_email')} IS NULL OR {_key('m.receiver_email')} NOT IN (SELECT email FROM users))"""

FRIENDSHIPS_SQL = f"""{_EDGES}, f AS (
  SELECT {_key('_id')} AS o, {_key('unnest(friends)')} AS fr FROM user_docs),
known AS (SELECT o, fr FROM f WHERE o <> fr AND o IN (SELECT email FROM users) AND fr IN (SELECT email FROM users))
SELECT least(o, fr) AS email_1, greatest(o, fr) AS email_2,
       bool_or(o < fr) AND bool_or(o > fr) AS mutual
FROM known GROUP BY 1, 2"""

PICTURES_SQL = f"""{_ALL}, usable AS (
  SELECT upload_id, {_key('owner_email')} AS owner_key, kind, content, uploaded_at,
         nullif({_strip('link')}, '') AS link
  FROM photo_uploads WHERE {_key('owner_email')} IN (SELECT email FROM users)),
kept AS (SELECT * FROM usable WHERE content IS NOT NULL OR link IS NOT NULL),
winners AS (SELECT arg_max(upload_id, (uploaded_at, upload_id)) AS upload_id FROM kept WHERE kind = 'profile'
            GROUP BY owner_key)
SELECT upload_id, owner_key AS owner_email, upload_id IN (SELECT upload_id FROM winners) AS is_profile,
       content IS NOT NULL AS has_content, link FROM kept"""

DOCUMENT_SUMMARY_SQL = f"""
SELECT _id AS doc_id, {_key('_id')} AS email_key,
       CAST(coalesce(len(likes), 0) AS INTEGER) AS likes_count,
       CAST(coalesce(len(messages), 0) AS INTEGER) AS messages_count,
       CAST(coalesce(len(friends), 0) AS INTEGER) AS friends_count,
       CASE WHEN regexp_matches({_strip('createdAt')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
            THEN try_strptime({_strip('createdAt')}, '%Y-%m-%dT%H:%M:%S') END AS created_at,
       CASE WHEN regexp_matches({_strip('updatedAt')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
            THEN try_strptime({_strip('updatedAt')}, '%Y-%m-%dT%H:%M:%S') END AS updated_at
FROM user_docs"""

EMAIL_QUALITY_SQL = f"""{_ALL}, keys AS (
  SELECT DISTINCT email FROM (
    SELECT email FROM cleansed UNION ALL SELECT email FROM xml_users
    UNION ALL SELECT {_key('_id')} FROM user_docs
    UNION ALL SELECT {_key('l.liked_email')} FROM (SELECT unnest(likes) AS l FROM user_docs)
    UNION ALL SELECT {_key('m.receiver_email')} FROM (SELECT unnest(messages) AS m FROM user_docs))
  WHERE email IS NOT NULL),
flagged AS (
  SELECT email, list_filter([
      CASE WHEN length(email) - length(replace(email, '@', '')) <> 1 THEN 'at_count' END,
      CASE WHEN contains(email, '..') THEN 'double_dot' END,
      CASE WHEN regexp_matches(email, '{_WS}') THEN 'inner_space' END,
      CASE WHEN regexp_matches(email, '[^\\x{{00}}-\\x{{7F}}]') THEN 'non_ascii' END,
      CASE WHEN ends_with(email, '.') THEN 'trailing_dot' END], lambda x: x IS NOT NULL) AS issues
  FROM keys)
SELECT email, issues FROM flagged WHERE len(issues) > 0"""

NAME_CONFLICTS_SQL = f"""{_ALL}, sheet_names AS (
  SELECT email, arg_max(last_name, CASE WHEN last_name IS NOT NULL THEN (src_file, row_num) END) AS sl,
         arg_max(first_name, CASE WHEN first_name IS NOT NULL THEN (src_file, row_num) END) AS sf
  FROM accepted GROUP BY email),
xml_names AS (
  SELECT email, arg_max(last_name, CASE WHEN last_name IS NOT NULL THEN ord END) AS xl,
         arg_max(first_name, CASE WHEN first_name IS NOT NULL THEN ord END) AS xf
  FROM people WHERE ord[1] = 1 GROUP BY email)
SELECT email, sl AS sheet_last, sf AS sheet_first, xl AS xml_last, xf AS xml_first
FROM sheet_names JOIN xml_names USING (email)
WHERE sl IS DISTINCT FROM xl OR sf IS DISTINCT FROM xf"""

LIST_INTERESTS_SQL = f"""{_ALL}
SELECT DISTINCT email, gender FROM (SELECT email, unnest(interests) AS gender FROM accepted)
WHERE gender IS NOT NULL"""

PRIVACY_CTES = f"""
erased AS (
  SELECT {_key('email')} AS email, min(requested_at) AS erased_at FROM account_requests
  WHERE lower({_strip('kind')}) = 'erase' AND {_key('email')} IN (SELECT email FROM users) GROUP BY 1
),
anonymized AS (
  SELECT m.doc_id, m.pos, CASE WHEN s.email IS NULL THEN m.sender_email END AS sender_email,
         CASE WHEN r.email IS NULL THEN m.receiver_email END AS receiver_email, m.content,
         CASE WHEN s.erased_at IS NULL THEN r.erased_at WHEN r.erased_at IS NULL THEN s.erased_at
              ELSE greatest(s.erased_at, r.erased_at) END AS anonymized_at
  FROM messages_t m LEFT JOIN erased s ON s.email = m.sender_email LEFT JOIN erased r ON r.email = m.receiver_email
)
"""

_PRIVACY = f"{_EDGES}, {PRIVACY_CTES}"

ANONYMIZED_MESSAGES_SQL = f"{_PRIVACY} SELECT * FROM anonymized"

PURGED_MESSAGES_SQL = f"""{_PRIVACY}
SELECT * FROM anonymized
WHERE anonymized_at IS NULL OR anonymized_at > TIMESTAMPTZ '2026-03-01 00:00:00+00' - INTERVAL 12 MONTH"""

ERASE_ACCOUNTS_SQL = f"""{_PRIVACY}, e AS (SELECT email FROM erased),
pictures_t AS (SELECT {_key('owner_email')} AS owner FROM photo_uploads
               WHERE (content IS NOT NULL OR nullif({_strip('link')}, '') IS NOT NULL)
                 AND {_key('owner_email')} IN (SELECT email FROM users)),
friends_t AS (SELECT DISTINCT least(o, fr) AS a, greatest(o, fr) AS b FROM (
                SELECT {_key('_id')} AS o, {_key('unnest(friends)')} AS fr FROM user_docs)
              WHERE o <> fr AND o IN (SELECT email FROM users) AND fr IN (SELECT email FROM users)),
interests_t AS (SELECT DISTINCT email, gender FROM (SELECT email, unnest(interests) AS gender FROM accepted)
                WHERE gender IS NOT NULL)
SELECT 'users' AS table_name, (SELECT count(*) FROM users WHERE email IN (SELECT email FROM e)) AS removed,
       0 AS anonymized
UNION ALL SELECT 'user_interests', (SELECT count(*) FROM interests_t WHERE email IN (SELECT email FROM e)), 0
UNION ALL SELECT 'hobby_preferences', (SELECT count(*) FROM user_prefs WHERE email IN (SELECT email FROM e)), 0
UNION ALL SELECT 'user_hobbies', (SELECT count(*) FROM user_hobbies WHERE email IN (SELECT email FROM e)), 0
UNION ALL SELECT 'likes', (SELECT count(*) FROM likes_t WHERE liker_email IN (SELECT email FROM e)
                             OR liked_email IN (SELECT email FROM e)), 0
UNION ALL SELECT 'friendships', (SELECT count(*) FROM friends_t WHERE a IN (SELECT email FROM e)
                                   OR b IN (SELECT email FROM e)), 0
UNION ALL SELECT 'pictures', (SELECT count(*) FROM pictures_t WHERE owner IN (SELECT email FROM e)), 0
UNION ALL SELECT 'messages', 0, (SELECT count(*) FROM anonymized WHERE anonymized_at IS NOT NULL)"""

DELETE_GENDER_LABEL_SQL = f"""{_ALL}, labels AS (
  SELECT gender AS label FROM accepted WHERE gender IS NOT NULL
  UNION SELECT unnest(interests) FROM accepted),
interests_t AS (SELECT DISTINCT email, gender FROM (SELECT email, unnest(interests) AS gender FROM accepted)
                WHERE gender IS NOT NULL)
SELECT 'genders' AS table_name, (SELECT count(*) FROM labels WHERE label = 'divers') AS removed, 0 AS nulled
UNION ALL SELECT 'user_interests', (SELECT count(*) FROM interests_t WHERE gender = 'divers'), 0
UNION ALL SELECT 'users', 0, (SELECT count(*) FROM users WHERE gender = 'divers')"""

RECTIFIED_USERS_SQL = f"""{_ALL}, reqs AS (
  SELECT request_id, requested_at, {_key('email')} AS email, lower({_strip('field')}) AS field, new_value
  FROM account_requests WHERE lower({_strip('kind')}) = 'rectify'),
valued AS (
  SELECT *, CASE
      WHEN field = 'birthdate' THEN CASE WHEN regexp_full_match({_strip('new_value')}, '[0-9]{{1,2}}\\.[0-9]{{1,2}}\\.[0-9]{{4}}')
                                         THEN CAST(CAST(try_strptime({_strip('new_value')}, '%d.%m.%Y') AS DATE) AS VARCHAR) END
      WHEN field = 'phone' THEN nullif(regexp_replace(new_value, '[^0-9]', '', 'g'), '')
      WHEN field = 'postcode' THEN CASE WHEN regexp_full_match({_strip('new_value')}, '[0-9]{{4,5}}')
                                        THEN {_strip('new_value')} END
      ELSE nullif({_strip('new_value')}, '') END AS value
  FROM reqs WHERE field IN ('last_name', 'first_name', 'birthdate', 'phone', 'street', 'house_number', 'postcode',
                            'city') AND new_value IS NOT NULL AND email IN (SELECT email FROM users)),
winners AS (
  SELECT email, field, arg_max(value, (requested_at, request_id)) AS value FROM valued
  WHERE value IS NOT NULL GROUP BY email, field)
SELECT u.email,
  {', '.join(f"coalesce((SELECT value FROM winners w WHERE w.email = u.email AND w.field = '{c}'), u.{c}) AS {c}"
             for c in ['last_name', 'first_name'])},
  coalesce((SELECT CAST(value AS DATE) FROM winners w WHERE w.email = u.email AND w.field = 'birthdate'),
           u.birthdate) AS birthdate,
  {', '.join(f"coalesce((SELECT value FROM winners w WHERE w.email = u.email AND w.field = '{c}'), u.{c}) AS {c}"
             for c in ['phone', 'street', 'house_number', 'postcode', 'city'])},
  u.gender
FROM users u"""

SCANNED_SHEET_SQL = f"WITH {SHEET_CTES} SELECT * FROM sheet"

SHEET_HOBBY_SCORES_SQL = f"WITH {SHEET_CTES} SELECT src_file, row_num, pos, hobby, score FROM scores"

XML_USERS_SQL = f"{_ALL} SELECT src_file, elem_pos, email, name, hobbies FROM xml_users"

QUARANTINED_EDGES_SQL = f"""{_DOCS}
SELECT doc_id, 'like' AS kind, pos, rules FROM doc_likes WHERE len(rules) > 0
UNION ALL
SELECT doc_id, 'message', pos, ['bad_time'] FROM doc_messages WHERE bad"""

INTEREST_HEALTH_SQL = f"""{_ALL}, pairs AS (
  SELECT DISTINCT email, gender FROM (SELECT email, unnest(interests) AS gender FROM accepted) WHERE gender IS NOT NULL)
SELECT
  CASE WHEN EXISTS (SELECT email FROM pairs GROUP BY email HAVING count(DISTINCT gender) >= 2)
       THEN 'OK: Mehrfach-Interessen vorhanden' ELSE 'WARN: Keine Person mit mehreren Interessen gefunden' END
    AS multi_ok,
  CASE WHEN EXISTS (SELECT email, gender FROM pairs GROUP BY email, gender HAVING count(*) > 1)
       THEN 'FEHLER: Duplikate in interessiert_an (gleiche Person/Geschlecht mehrfach)' ELSE 'OK' END
    AS duplicates_ok,
  CASE WHEN EXISTS (SELECT email FROM users WHERE email NOT IN (SELECT email FROM pairs))
       THEN 'WARN: Es gibt Nutzer ohne Eintrag in interessiert_an' ELSE 'OK' END AS coverage_ok"""

IMPORT_DOCUMENT_COUNTS_SQL = f"""{_EDGES}, attempted AS (
  SELECT 'likes' AS kind, count(*) AS n FROM doc_likes WHERE len(rules) = 0
    AND liker_key IN (SELECT email FROM users) AND liked_key IN (SELECT email FROM users)
  UNION ALL SELECT 'messages', count(*) FROM known_messages)
SELECT a.kind, a.n AS attempted,
       CASE a.kind WHEN 'likes' THEN (SELECT count(*) FROM likes_t) ELSE (SELECT count(*) FROM messages_t) END
         AS inserted,
       (SELECT count(*) FROM ({SKIPPED_EDGES_SQL}) s WHERE s.kind = a.kind) AS skipped
FROM attempted a"""
