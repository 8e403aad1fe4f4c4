"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes one job's result from the same tables registered as
views under their names; tests compare the Spark jobs with them.  The
fragments below spell the match keys in SQL exactly as the column functions
of ``caselink.functions.text`` define them.
"""

from __future__ import annotations

from caselink.functions.text import LEGAL_FORMS, PY_WHITESPACE
from caselink.sources.workbooks import ROLE_ALIASES

_WS = "'" + PY_WHITESPACE.replace("'", "''") + "'"
_LEGAL = ", ".join(f"'{t}'" for t in LEGAL_FORMS)


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_strip(x)} = '')"


def _norm(x: str) -> str:
    return (f"trim(regexp_replace(lower(replace(coalesce({x}, ''), '_x000D_', ' ')), "
            f"'[^a-z0-9+\\-]+', ' ', 'g'), ' ')")


def _company(x: str) -> str:
    return (f"array_to_string(list_filter(string_split({_norm(x)}, ' '), "
            f"lambda w: w <> '' AND w NOT IN ({_LEGAL})), ' ')")


def _swap(x: str) -> str:
    s = f"coalesce({x}, '')"
    return (f"(CASE WHEN contains({s}, ',') THEN {_strip(f'split_part({s}, {chr(39)},{chr(39)}, 2)')} || ' ' || "
            f"{_strip(f'split_part({s}, {chr(39)},{chr(39)}, 1)')} ELSE {s} END)")


def _person(x: str) -> str:
    return _norm(_swap(x))


_VERSIONS = "(SELECT DISTINCT ON (Id, LastModifiedDate) * FROM cases)"

NORMALIZE_COMPANY_NAMES_SQL = f"SELECT Id, {_company('Name')} AS name_key FROM accounts"

NORMALIZE_CONTACT_NAMES_SQL = f"SELECT Id, {_person('FullName')} AS person_key FROM contacts"

LAST_WINS_ACCOUNT_INDEX_SQL = f"""
SELECT k AS name_key, arg_max(Id, row_ord) AS Id, min(row_ord) AS first_ord
FROM (SELECT Id, row_ord,
             array_to_string(list_filter(string_split(trim(regexp_replace(lower(coalesce(Name, '')),
                 '[^a-z0-9]+', ' ', 'g'), ' '), ' '), lambda w: w <> '' AND w NOT IN ({_LEGAL})), ' ') AS k
      FROM accounts)
WHERE k <> ''
GROUP BY k
"""

DISTINCT_ACCOUNT_KEYS_SQL = f"""
SELECT name_key, first_ord, rank() OVER (ORDER BY first_ord) AS key_rank
FROM (SELECT {_company('Name')} AS name_key, min(row_ord) AS first_ord FROM accounts
      WHERE {_company('Name')} <> '' GROUP BY 1)
"""

EXACT_ACCOUNT_LINK_SQL = f"""
WITH v AS {_VERSIONS},
idx AS (SELECT k, arg_min(Id, row_ord) AS aid
        FROM (SELECT Id, row_ord, {_company('Name')} AS k FROM accounts) WHERE k <> '' GROUP BY k)
SELECT v.Id, v.LastModifiedDate,
       CASE WHEN NOT {_blank('v.AccountId')} THEN v.AccountId ELSE idx.aid END AS account_id,
       CASE WHEN NOT {_blank('v.AccountId')} THEN 'stored' WHEN idx.aid IS NOT NULL THEN 'exact'
            ELSE 'no_match' END AS method
FROM v LEFT JOIN idx ON {_blank('v.AccountId')} AND idx.k = {_company('v.Account_Name__c')}
"""

EXACT_CONTACT_LINK_SQL = f"""
WITH v AS {_VERSIONS},
idx AS (SELECT k, arg_min(Id, row_ord) AS cid
        FROM (SELECT Id, row_ord, {_person('FullName')} AS k FROM contacts) WHERE k <> '' GROUP BY k)
SELECT v.Id, v.LastModifiedDate,
       CASE WHEN NOT {_blank('v.ContactId')} THEN v.ContactId ELSE idx.cid END AS contact_id,
       CASE WHEN NOT {_blank('v.ContactId')} THEN 'stored' WHEN idx.cid IS NOT NULL THEN 'exact'
            ELSE 'no_match' END AS method
FROM v LEFT JOIN idx ON {_blank('v.ContactId')} AND idx.k = {_person('v.Contact_Name__c')}
"""

FILTER_UNRESOLVED_SQL = f"""
SELECT Id, LastModifiedDate, {_blank('AccountId')} AS needs_account, {_blank('ContactId')} AS needs_contact
FROM {_VERSIONS} WHERE {_blank('AccountId')} OR {_blank('ContactId')}
"""

COMBINE_CASE_TEXT_SQL = f"""
SELECT Id, LastModifiedDate,
       coalesce(Email_Summary__c, '') || ' ' || coalesce(Subject, '') || ' ' || coalesce(Description, '') AS raw_text,
       {_norm("coalesce(Email_Summary__c, '') || ' ' || coalesce(Subject, '') || ' ' || coalesce(Description, '')")} AS text_key
FROM {_VERSIONS}
"""

_FIRST_MATCH_TEXT = "lower(coalesce(Email_Summary__c, '') || ' ' || coalesce(Description, ''))"

CLASSIFY_FIRST_MATCH_SQL = f"""
SELECT Id, LastModifiedDate,
  CASE WHEN contains(t, 'cpq') THEN 'CPQ Issues' WHEN contains(t, 'salesforce') THEN 'Configuration'
       WHEN contains(t, 'email template') THEN 'Client Project'
       WHEN contains(t, 'bug') OR contains(t, 'issue') OR contains(t, 'error') THEN 'Problem'
       WHEN contains(t, 'feature request') THEN 'Feature Request' ELSE 'Miscellaneous Type' END AS type,
  CASE WHEN contains(t, 'servicedesk') THEN 'ServiceDesk+ App' WHEN contains(t, 'springcm') THEN 'SpringCM Project'
       WHEN contains(t, 'salesforce') THEN 'Salesforce Project' WHEN contains(t, 'credit app') THEN 'Credit App'
       WHEN contains(t, 'email template') THEN 'Email Template' ELSE 'Miscellaneous SubType' END AS sub_type,
  CASE WHEN contains(t, 'training') THEN 'Client Training'
       WHEN contains(t, 'login') OR contains(t, 'sso') OR contains(t, 'access') OR contains(t, 'permission') THEN 'System Access'
       WHEN contains(t, 'report') OR contains(t, 'dashboard') THEN 'Reporting'
       WHEN contains(t, 'data') OR contains(t, 'etl') OR contains(t, 'extract') THEN 'Data Extraction'
       WHEN contains(t, 'plan') OR contains(t, 'scope') OR contains(t, 'roadmap') THEN 'Planning'
       WHEN contains(t, 'integrat') OR contains(t, 'api') THEN 'Integration' ELSE 'Case Management' END AS category
FROM (SELECT *, {_FIRST_MATCH_TEXT} AS t FROM {_VERSIONS})
"""

KEYWORD_SCORES_SQL = f"""
WITH v AS (SELECT Id, LastModifiedDate, {_norm('Email_Summary__c')} AS s, {_norm('Subject')} AS j,
                  {_norm('Description')} AS d FROM {_VERSIONS})
SELECT v.Id, v.LastModifiedDate, r.dimension, r.label,
       sum((3 * contains(v.s, r.keyword)::INT + 2 * contains(v.j, r.keyword)::INT + contains(v.d, r.keyword)::INT)
           * greatest(1, length(r.keyword) // 4))::BIGINT AS score
FROM v, keyword_rules r
GROUP BY ALL HAVING score > 0
"""

DEFAULT_LABEL_SQL = """
SELECT dimension,
       coalesce(arg_min(label, (CASE label WHEN 'Miscellaneous Type' THEN 0 WHEN 'Miscellaneous SubType' THEN 1
                                WHEN 'Case Management' THEN 2 ELSE 3 END) * 1000000 + label_ord), '') AS default_label
FROM label_vocab GROUP BY dimension
"""

_PURGE_LIKE = "lower({col}) LIKE lower(replace(replace(r.pattern, '\\', '\\\\'), '_', '\\_')) ESCAPE '\\'"

FILTER_BLOCKED_SENDERS_SQL = """
SELECT DISTINCT ON (c.Id, c.LastModifiedDate) c.Id, c.LastModifiedDate, c.SuppliedName, c.SuppliedEmail
FROM cases c JOIN purge_rules r ON r.rule_set = 'main' AND r.effect = 'select' AND r.op = 'equals'
 AND ((r.column_name = 'SuppliedName' AND lower(c.SuppliedName) = lower(r.pattern))
   OR (r.column_name = 'SuppliedEmail' AND lower(c.SuppliedEmail) = lower(r.pattern)))
"""

FILTER_SUBJECT_PATTERNS_SQL = f"""
SELECT DISTINCT ON (c.Id, c.LastModifiedDate) c.Id, c.LastModifiedDate, c.Subject
FROM cases c JOIN purge_rules r ON r.rule_set = 'main' AND r.effect = 'select' AND r.op = 'like'
 AND r.column_name = 'Subject' AND {_PURGE_LIKE.format(col='c.Subject')}
"""

EXCLUDE_PROTECTED_IDS_SQL = """
SELECT Id, LastModifiedDate FROM (SELECT DISTINCT Id, LastModifiedDate FROM cases)
WHERE Id NOT IN (SELECT pattern FROM purge_rules WHERE rule_set = 'main' AND effect = 'spare'
                 AND column_name = 'Id' AND op = 'equals')
"""

_RULE_HOLDS = (
    "(CASE r.column_name WHEN 'Subject' THEN c.Subject WHEN 'SuppliedName' THEN c.SuppliedName "
    "WHEN 'SuppliedEmail' THEN c.SuppliedEmail WHEN 'Id' THEN c.Id END) IS NOT NULL AND "
    "CASE r.op WHEN 'equals' THEN lower(CASE r.column_name WHEN 'Subject' THEN c.Subject "
    "WHEN 'SuppliedName' THEN c.SuppliedName WHEN 'SuppliedEmail' THEN c.SuppliedEmail WHEN 'Id' THEN c.Id END) "
    "= lower(r.pattern) ELSE " + _PURGE_LIKE.format(
        col="CASE r.column_name WHEN 'Subject' THEN c.Subject WHEN 'SuppliedName' THEN c.SuppliedName "
            "WHEN 'SuppliedEmail' THEN c.SuppliedEmail WHEN 'Id' THEN c.Id END") + " END"
)

PURGE_AUTO_CASES_SQL = f"""
SELECT c.Id, c.Subject, c.CreatedDate, c.Status, c.Type, c.Sub_Type__c, c.Category__c, c.Assign_To__c
FROM cases c
WHERE EXISTS (SELECT 1 FROM purge_rules r WHERE r.rule_set = 'main' AND r.effect = 'select' AND {_RULE_HOLDS})
  AND NOT EXISTS (SELECT 1 FROM purge_rules r WHERE r.rule_set = 'main' AND r.effect = 'spare' AND {_RULE_HOLDS})
ORDER BY c.CreatedDate DESC, c.Id
"""

DELETE_AUTO_CASES_SQL = f"""
SELECT * FROM cases WHERE Id NOT IN (
  SELECT c.Id FROM cases c, (SELECT DISTINCT rule_set FROM purge_rules) s
  WHERE EXISTS (SELECT 1 FROM purge_rules r WHERE r.rule_set = s.rule_set AND r.effect = 'select' AND {_RULE_HOLDS})
    AND NOT EXISTS (SELECT 1 FROM purge_rules r WHERE r.rule_set = s.rule_set AND r.effect = 'spare' AND {_RULE_HOLDS}))
"""

UPSERT_CASE_UPDATES_SQL = """
WITH t AS (SELECT Id, arg_max_null(AccountId, LastModifiedDate) AS AccountId, arg_max_null(ContactId, LastModifiedDate) AS ContactId,
                  arg_max_null(Type, LastModifiedDate) AS Type, arg_max_null(Sub_Type__c, LastModifiedDate) AS Sub_Type__c,
                  arg_max_null(Category__c, LastModifiedDate) AS Category__c, arg_max_null(Status, LastModifiedDate) AS Status,
                  max(LastModifiedDate) AS LastModifiedDate FROM cases GROUP BY Id),
u AS (SELECT * FROM case_updates WHERE Id IN (SELECT Id FROM case_updates GROUP BY Id HAVING count(*) = 1))
SELECT coalesce(t.Id, u.Id) AS Id,
       CASE WHEN u.Id IS NOT NULL AND u.AccountId IS NOT NULL THEN u.AccountId ELSE t.AccountId END AS AccountId,
       CASE WHEN u.Id IS NOT NULL AND u.ContactId IS NOT NULL THEN u.ContactId ELSE t.ContactId END AS ContactId,
       CASE WHEN u.Id IS NOT NULL AND u.Type IS NOT NULL THEN u.Type ELSE t.Type END AS Type,
       CASE WHEN u.Id IS NOT NULL AND u.Sub_Type__c IS NOT NULL THEN u.Sub_Type__c ELSE t.Sub_Type__c END AS Sub_Type__c,
       CASE WHEN u.Id IS NOT NULL AND u.Category__c IS NOT NULL THEN u.Category__c ELSE t.Category__c END AS Category__c,
       t.Status,
       CASE WHEN u.Id IS NOT NULL THEN u.updated_at ELSE t.LastModifiedDate END AS LastModifiedDate
FROM t FULL OUTER JOIN u ON t.Id = u.Id
"""

# Query name -> reference SQL.
def _names_person(x: str) -> str:
    return f"trim(regexp_replace(lower({_swap(x)}), '[^a-z0-9\\-]+', ' ', 'g'), ' ')"


def _plain_company(x: str) -> str:
    return (f"array_to_string(list_filter(string_split(trim(regexp_replace(lower(coalesce({x}, '')), "
            f"'[^a-z0-9]+', ' ', 'g'), ' '), ' '), lambda w: w <> '' AND w NOT IN ({_LEGAL})), ' ')")


KEYWORD_LABEL_SQL = f"""
WITH v AS (SELECT Id, LastModifiedDate, {_norm('Email_Summary__c')} AS s, {_norm('Subject')} AS j,
                  {_norm('Description')} AS d FROM {_VERSIONS}),
sc AS (SELECT v.Id, v.LastModifiedDate, r.dimension, r.label, min(r.rule_ord) AS ro,
              sum((3 * contains(v.s, r.keyword)::INT + 2 * contains(v.j, r.keyword)::INT
                   + contains(v.d, r.keyword)::INT) * greatest(1, length(r.keyword) // 4))::BIGINT AS score
       FROM v, keyword_rules r GROUP BY ALL HAVING score > 0),
best AS (SELECT Id, LastModifiedDate, dimension, first(label ORDER BY score DESC, ro, label) AS label, max(score) AS score
         FROM sc GROUP BY ALL)
SELECT v.Id, v.LastModifiedDate, d.dimension, best.label, coalesce(best.score, 0)::BIGINT AS score
FROM v CROSS JOIN (SELECT DISTINCT dimension FROM keyword_rules) d
LEFT JOIN best ON best.Id = v.Id AND best.LastModifiedDate = v.LastModifiedDate AND best.dimension = d.dimension
"""

_VOCAB_RULE = (
    "CASE WHEN {col} IS NULL OR {col} = '' OR {col} IN (SELECT label FROM label_vocab WHERE dimension = '{dim}') "
    "THEN {col} ELSE (SELECT default_label FROM dl WHERE dimension = '{dim}') END AS {col}"
)

ENFORCE_VOCABULARY_SQL = f"""
WITH dl AS ({DEFAULT_LABEL_SQL})
SELECT Id, LastModifiedDate, {_VOCAB_RULE.format(col='Type', dim='type')},
       {_VOCAB_RULE.format(col='Sub_Type__c', dim='sub_type')}, {_VOCAB_RULE.format(col='Category__c', dim='category')}
FROM {_VERSIONS}
"""

FILL_BLANK_LABELS_SQL = f"""
WITH fm AS ({CLASSIFY_FIRST_MATCH_SQL})
SELECT v.Id, v.LastModifiedDate,
       CASE WHEN {_blank('v.Type')} THEN fm.type ELSE v.Type END AS Type,
       CASE WHEN {_blank('v.Sub_Type__c')} THEN fm.sub_type ELSE v.Sub_Type__c END AS Sub_Type__c,
       CASE WHEN {_blank('v.Category__c')} THEN fm.category ELSE v.Category__c END AS Category__c
FROM {_VERSIONS} v JOIN fm ON fm.Id = v.Id AND fm.LastModifiedDate = v.LastModifiedDate
"""

FILL_BLANK_IDS_SQL = f"""
WITH a AS ({EXACT_ACCOUNT_LINK_SQL}), c AS ({EXACT_CONTACT_LINK_SQL})
SELECT a.Id, a.LastModifiedDate, coalesce(a.account_id, '') AS AccountId, coalesce(c.contact_id, '') AS ContactId
FROM a JOIN c ON a.Id = c.Id AND a.LastModifiedDate = c.LastModifiedDate
"""

ACCOUNT_VIA_CONTACT_SQL = f"""
WITH keys AS (SELECT k, arg_min(AccountId, row_ord) FILTER (WHERE NOT {_blank('AccountId')}) AS aid
              FROM (SELECT AccountId, row_ord, {_names_person('FullName')} AS k FROM contacts)
              WHERE k <> '' GROUP BY k)
SELECT v.Id, v.LastModifiedDate, keys.aid AS account_id
FROM {_VERSIONS} v JOIN keys ON keys.k = {_names_person('v.Contact_Name__c')}
"""

PREFER_ACCOUNT_WITH_CONTACTS_SQL = f"""
WITH keys AS (SELECT k, arg_min(Id, row_ord) FILTER (WHERE Id IN (SELECT AccountId FROM contacts
                                                                 WHERE AccountId IS NOT NULL)) AS aid
              FROM (SELECT Id, row_ord, {_plain_company('Name')} AS k FROM accounts) WHERE k <> '' GROUP BY k)
SELECT v.Id, v.LastModifiedDate, keys.aid AS account_id,
       CASE WHEN keys.aid IS NOT NULL THEN 'exact_with_contact_preference' END AS method
FROM {_VERSIONS} v JOIN keys ON keys.k = {_plain_company('v.Account_Name__c')}
WHERE NOT {_blank('v.Contact_Name__c')}
"""

PREFER_CONTACT_IN_ACCOUNT_SQL = f"""
WITH hint AS ({EXACT_ACCOUNT_LINK_SQL}),
ck AS (SELECT Id, row_ord, AccountId, {_names_person('FullName')} AS k FROM contacts),
vv AS (SELECT v.Id, v.LastModifiedDate, {_names_person('v.Contact_Name__c')} AS k, hint.account_id AS h
       FROM {_VERSIONS} v JOIN hint ON hint.Id = v.Id AND hint.LastModifiedDate = v.LastModifiedDate)
SELECT vv.Id, vv.LastModifiedDate,
       coalesce(arg_min(ck.Id, ck.row_ord) FILTER (WHERE ck.AccountId = vv.h), arg_min(ck.Id, ck.row_ord)) AS contact_id,
       CASE WHEN count(*) FILTER (WHERE ck.AccountId = vv.h) > 0 THEN 'exact_with_account_pref' ELSE 'exact' END
         AS method
FROM vv JOIN ck ON ck.k = vv.k
WHERE vv.k <> ''
GROUP BY vv.Id, vv.LastModifiedDate
"""

BACKFILL_ACCOUNT_FROM_CONTACT_SQL = f"""
WITH a AS ({EXACT_ACCOUNT_LINK_SQL}), c AS ({EXACT_CONTACT_LINK_SQL})
SELECT a.Id, a.LastModifiedDate,
       CASE WHEN a.account_id IS NULL AND c.method = 'exact' AND NOT {_blank('ct.AccountId')} THEN ct.AccountId
            ELSE a.account_id END AS account_id,
       c.contact_id
FROM a JOIN c ON a.Id = c.Id AND a.LastModifiedDate = c.LastModifiedDate
LEFT JOIN contacts ct ON c.method = 'exact' AND ct.Id = c.contact_id
"""

WEIGHTED_CASE_TEXT_SQL = f"""
SELECT Id, LastModifiedDate,
       {_norm("concat_ws(' ', coalesce(Email_Summary__c, ''), coalesce(Email_Summary__c, ''), coalesce(Email_Summary__c, ''), coalesce(Subject, ''), coalesce(Subject, ''), coalesce(Description, ''))")} AS weighted_text
FROM {_VERSIONS}
"""


def _clean_field(x: str) -> str:
    return f"{_strip(f'replace(replace({x}, {chr(39)}_x000D_{chr(39)}, {chr(39)} {chr(39)}), chr(10), {chr(39)} {chr(39)})')} AS {x}"


CLEAN_CASE_TEXT_FIELDS_SQL = f"""
SELECT Id, LastModifiedDate, {_clean_field('Email_Summary__c')}, {_clean_field('Subject')}, {_clean_field('Description')}
FROM cases
"""

EXCLUDE_REPLIES_SQL = f"""
SELECT c.Id, c.LastModifiedDate FROM {_VERSIONS} c
WHERE NOT EXISTS (SELECT 1 FROM purge_rules r WHERE r.rule_set = 'main' AND r.effect = 'spare'
                  AND r.column_name = 'Subject' AND r.op = 'like' AND c.Subject IS NOT NULL
                  AND {_PURGE_LIKE.format(col='c.Subject')})
"""

EXTRACT_CASES_SQL = f"""
SELECT Id, LastModifiedDate, AccountId, ContactId, Account_Name__c, Description, Email_Summary__c, Type,
       Sub_Type__c, Category__c FROM {_VERSIONS}
"""

DEDUPE_CASE_ROWS_SQL = """
SELECT DISTINCT Id, AccountId, ContactId, Account_Name__c, Contact_Name__c, Email_Summary__c, Subject, Description,
       Type, Sub_Type__c, Category__c, Status, Assign_To__c, SuppliedName, SuppliedEmail, CreatedDate, LastModifiedDate
FROM cases
"""

def _cosine(a: str, b: str) -> str:
    return (f"CASE WHEN list_dot_product({a}::DOUBLE[], {a}::DOUBLE[]) = 0 "
            f"OR list_dot_product({b}::DOUBLE[], {b}::DOUBLE[]) = 0 THEN 0.0 "
            f"ELSE list_dot_product({a}::DOUBLE[], {b}::DOUBLE[]) / (sqrt(list_dot_product({a}::DOUBLE[], {a}::DOUBLE[])) "
            f"* sqrt(list_dot_product({b}::DOUBLE[], {b}::DOUBLE[]))) END")


def _semantic_link(lookup: str, kind: str, out: str) -> str:
    return f"""
WITH c AS (SELECT vec_key AS Id, vec FROM text_vectors WHERE kind = 'case'),
k AS (SELECT t.vec_key AS key, t.vec, l.row_ord FROM text_vectors t JOIN {lookup} l ON l.Id = t.vec_key
      WHERE t.kind = '{kind}'),
s AS (SELECT c.Id, k.key, k.row_ord, {_cosine('c.vec', 'k.vec')} AS score FROM c, k)
SELECT Id, first(key ORDER BY score DESC, row_ord) AS best_{out}, max(score) AS score,
       CASE WHEN max(score) >= 0.80 THEN first(key ORDER BY score DESC, row_ord) END AS {out}_id
FROM s GROUP BY Id
"""


SEMANTIC_ACCOUNT_LINK_SQL = _semantic_link("accounts", "account", "account")
SEMANTIC_CONTACT_LINK_SQL = _semantic_link("contacts", "contact", "contact")

SEMANTIC_LABEL_SQL = f"""
WITH c AS (SELECT vec_key AS Id, vec FROM text_vectors WHERE kind = 'case'),
l AS (SELECT DISTINCT v.dimension, v.label, v.label_ord, t.vec FROM label_vocab v
      JOIN text_vectors t ON t.vec_key = v.vec_key),
s AS (SELECT c.Id, l.dimension, l.label, l.label_ord, {_cosine('c.vec', 'l.vec')} AS score FROM c, l)
SELECT Id, dimension, first(label ORDER BY score DESC, label_ord) AS best_label, max(score) AS score,
       CASE WHEN max(score) >= 0.55 THEN first(label ORDER BY score DESC, label_ord) END AS label
FROM s GROUP BY Id, dimension
"""

FILTER_BLANK_KEYS_SQL = f"""
SELECT 'account' AS kind, Id, {_company('Name')} AS match_key FROM accounts WHERE {_company('Name')} <> ''
UNION ALL
SELECT 'contact' AS kind, Id, {_person('FullName')} AS match_key FROM contacts WHERE {_person('FullName')} <> ''
"""

UNION_LOOKUP_EXPORTS_SQL = """
SELECT DISTINCT 'account' AS source, Id, Name, '' AS FirstName, '' AS LastName, '' AS FullName, '' AS AccountId,
       '' AS Email, row_ord FROM accounts
UNION ALL
SELECT DISTINCT 'contact' AS source, Id, '' AS Name, FirstName, LastName, FullName, AccountId, Email, row_ord
FROM contacts
"""

LOAD_LOOKUP_EXPORTS_SQL = """
SELECT 'account' AS kind, Id, Name AS name, NULL::VARCHAR AS account_id, row_ord FROM accounts
UNION ALL
SELECT 'contact' AS kind, Id, FullName AS name, AccountId AS account_id, row_ord FROM contacts
"""

CLEAN_SHEET_CELLS_SQL = f"""
SELECT path, sheet, row_ord,
       list_transform(cells, lambda c: {_strip("regexp_replace(replace(coalesce(c, ''), '_x000D_', ' '), '[\r\n\t]', ' ', 'g')")})
         AS cells
FROM sheet_rows
"""

TRIM_HEADERS_SQL = f"""
SELECT path, sheet, list_transform(cells, lambda c: {_strip('c')}) AS headers FROM sheet_rows WHERE row_ord = 0
"""

ACCOUNT_NAME_INDEX_SQL = f"""
SELECT k AS name_key, list({{'Id': Id, 'Name': Name}} ORDER BY row_ord) AS candidates, min(row_ord) AS first_ord
FROM (SELECT Id, Name, row_ord, {_company('Name')} AS k FROM accounts) WHERE k <> '' GROUP BY k
"""

CONTACT_NAME_INDEX_SQL = f"""
SELECT k AS person_key, list({{'Id': Id, 'AccountId': AccountId}} ORDER BY row_ord) AS candidates,
       min(row_ord) AS first_ord
FROM (SELECT Id, AccountId, row_ord, {_person('FullName')} AS k FROM contacts) WHERE k <> '' GROUP BY k
"""

def _role_position(aliases: list[str]) -> str:
    exact = [f"CASE WHEN coalesce(list_position(headers, '{a}'), 0) > 0 THEN list_position(headers, '{a}') END"
             for a in aliases]
    lowered = "list_reverse(list_transform(headers, lambda h: lower(h)))"
    folded = [f"CASE WHEN coalesce(list_position({lowered}, '{a.lower()}'), 0) > 0 "
              f"THEN len(headers) - list_position({lowered}, '{a.lower()}') + 1 END" for a in aliases]
    return "coalesce(" + ", ".join(exact + folded) + ")"


INGEST_CASE_WORKBOOKS_SQL = f"""
WITH ch AS (SELECT path, arg_min(sheet, (CASE WHEN sheet = 'Full Acc and Contact' THEN 0 ELSE 1 END) * 1000000
                                 + sheet_ord) AS sheet
            FROM (SELECT DISTINCT path, sheet, sheet_ord FROM sheet_rows) GROUP BY path),
h AS (SELECT r.path, r.sheet, any_value(r.cells) AS headers FROM sheet_rows r
      JOIN ch ON ch.path = r.path AND ch.sheet = r.sheet WHERE r.row_ord = 0 GROUP BY r.path, r.sheet),
d AS (SELECT r.path, r.row_ord, r.cells, h.headers FROM sheet_rows r
      JOIN h ON h.path = r.path AND h.sheet = r.sheet WHERE r.row_ord >= 1)
SELECT path, row_ord,
       {", ".join(f"coalesce(cells[{_role_position(a)}], '') AS {role}" for role, a in ROLE_ALIASES.items())}
FROM d
"""

REFERENCE_SQL = {
    "normalize_company_names": NORMALIZE_COMPANY_NAMES_SQL,
    "normalize_contact_names": NORMALIZE_CONTACT_NAMES_SQL,
    "last_wins_account_index": LAST_WINS_ACCOUNT_INDEX_SQL,
    "distinct_account_keys": DISTINCT_ACCOUNT_KEYS_SQL,
    "exact_account_link": EXACT_ACCOUNT_LINK_SQL,
    "exact_contact_link": EXACT_CONTACT_LINK_SQL,
    "filter_unresolved": FILTER_UNRESOLVED_SQL,
    "combine_case_text": COMBINE_CASE_TEXT_SQL,
    "classify_first_match": CLASSIFY_FIRST_MATCH_SQL,
    "keyword_scores": KEYWORD_SCORES_SQL,
    "default_label": DEFAULT_LABEL_SQL,
    "filter_blocked_senders": FILTER_BLOCKED_SENDERS_SQL,
    "filter_subject_patterns": FILTER_SUBJECT_PATTERNS_SQL,
    "exclude_protected_ids": EXCLUDE_PROTECTED_IDS_SQL,
    "purge_auto_cases": PURGE_AUTO_CASES_SQL,
    "delete_auto_cases": DELETE_AUTO_CASES_SQL,
    "upsert_case_updates": UPSERT_CASE_UPDATES_SQL,
    "keyword_label": KEYWORD_LABEL_SQL,
    "enforce_vocabulary": ENFORCE_VOCABULARY_SQL,
    "fill_blank_labels": FILL_BLANK_LABELS_SQL,
    "fill_blank_ids": FILL_BLANK_IDS_SQL,
    "account_via_contact": ACCOUNT_VIA_CONTACT_SQL,
    "prefer_account_with_contacts": PREFER_ACCOUNT_WITH_CONTACTS_SQL,
    "prefer_contact_in_account": PREFER_CONTACT_IN_ACCOUNT_SQL,
    "backfill_account_from_contact": BACKFILL_ACCOUNT_FROM_CONTACT_SQL,
    "weighted_case_text": WEIGHTED_CASE_TEXT_SQL,
    "clean_case_text_fields": CLEAN_CASE_TEXT_FIELDS_SQL,
    "exclude_replies": EXCLUDE_REPLIES_SQL,
    "extract_cases": EXTRACT_CASES_SQL,
    "dedupe_case_rows": DEDUPE_CASE_ROWS_SQL,
    "semantic_account_link": SEMANTIC_ACCOUNT_LINK_SQL,
    "semantic_contact_link": SEMANTIC_CONTACT_LINK_SQL,
    "semantic_label": SEMANTIC_LABEL_SQL,
    "filter_blank_keys": FILTER_BLANK_KEYS_SQL,
    "union_lookup_exports": UNION_LOOKUP_EXPORTS_SQL,
    "load_lookup_exports": LOAD_LOOKUP_EXPORTS_SQL,
    "clean_sheet_cells": CLEAN_SHEET_CELLS_SQL,
    "trim_headers": TRIM_HEADERS_SQL,
    "account_name_index": ACCOUNT_NAME_INDEX_SQL,
    "contact_name_index": CONTACT_NAME_INDEX_SQL,
    "ingest_case_workbooks": INGEST_CASE_WORKBOOKS_SQL,
}
