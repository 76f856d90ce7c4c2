"""The warehouse rules restated in plain SQL for DuckDB, as an independent check.

Each constant is a complete query over the raw exports, registered as views
named ``client_export``, ``transaction_export`` and ``branch_registry``. They
share ``WAREHOUSE_LAYERS``, a chain of CTEs that stages, classifies and
cleans both exports and builds the star. Means and percentages use integer
arithmetic in hundredths so that DuckDB's floating-point ``avg`` never enters.
Tests run these queries and compare them with the Spark jobs.
"""

from __future__ import annotations

import re


def _title(expr: str) -> str:
    """Title case of a trimmed text: upper first character of each letter/digit run."""
    runs = r"'[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'"
    word = r"'^[\p{L}\p{Nd}]'"
    return (
        f"array_to_string(list_transform(regexp_extract_all(trim({expr}, ' '), {runs}), "
        f"lambda p: CASE WHEN regexp_matches(p, {word}) THEN upper(p[1]) || lower(p[2:]) ELSE p END), '')"
    )


def _id(expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({expr}, ' '), '[0-9]+') THEN try_cast(trim({expr}, ' ') AS BIGINT) END"


def _date(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND substr({expr}, 1, 4) <> '0000' THEN try_cast({expr} AS DATE) END"
    )


def _number(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({expr}, ' '), '[+-]?[0-9]+([.][0-9]+)?') "
        f"THEN try_cast(trim({expr}, ' ') AS DECIMAL(38,2)) END"
    )


def _mean(total: str, n: str) -> str:
    """Exact mean rounded half away from zero, as DECIMAL(18,2)."""
    cents = f"CAST(({total}) * 100 AS HUGEINT)"
    q = f"sign({cents}) * ((2 * abs({cents}) + ({n})) // (2 * ({n})))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


def _pct(part: str, whole: str) -> str:
    """100 * part / whole rounded half away from zero, for non-negative integers."""
    q = f"(20000 * CAST({part} AS HUGEINT) + ({whole})) // (2 * ({whole}))"
    return f"CAST(CAST({q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2))"


def _staged(table: str, widths: dict[str, int]) -> str:
    cols = ", ".join(f"nullif({c}, '') AS {c}" for c in widths)
    ok = " AND ".join(f"coalesce(length({c}) <= {w}, true)" for c, w in widths.items())
    bad = " OR ".join(f"coalesce(length({c}) > {w}, false)" for c, w in widths.items())
    return cols, ok, bad


_CLIENT_W = {
    "client_id": 20, "nom": 100, "prenom": 100, "date_naissance": 20, "genre": 20,
    "email": 150, "telephone": 30, "ville": 100, "segment": 50,
}
_TXN_W = {
    "transaction_id": 20, "client_id": 20, "nom_agence": 150, "ville_agence": 100, "region_agence": 100,
    "date_transaction": 20, "type_transaction": 50, "montant": 20, "canal": 30, "statut": 20, "frais": 20,
}
_C_COLS, _C_OK, _C_BAD = _staged("client_export", _CLIENT_W)
_T_COLS, _T_OK, _T_BAD = _staged("transaction_export", _TXN_W)
_C_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _CLIENT_W)
_T_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in _TXN_W)

WAREHOUSE_LAYERS = f"""
WITH
flagged_clients AS (
  SELECT {_C_COLS}, fichier, recu_le FROM client_export
),
staged_clients AS (SELECT * FROM flagged_clients WHERE {_C_OK}),
flagged_transactions AS (
  SELECT {_T_COLS}, fichier, recu_le FROM transaction_export
),
staged_transactions AS (SELECT * FROM flagged_transactions WHERE {_T_OK}),
client_rows AS (
  SELECT s.*,
    {_id('client_id')} AS client_num,
    {_title('nom')} AS c_nom,
    {_title('prenom')} AS c_prenom,
    {_date('date_naissance')} AS c_date_naissance,
    CASE WHEN genre IN ('Homme', 'H', 'M', 'Masculin', 'Male') THEN 'Homme'
         WHEN genre IN ('Femme', 'F', 'Feminin', 'Female') THEN 'Femme' END AS c_genre,
    CASE WHEN email LIKE '%@%.%' THEN lower(trim(email, ' ')) END AS c_email,
    trim(telephone, ' ') AS c_telephone,
    {_title('ville')} AS c_ville,
    trim(segment, ' ') AS c_segment
  FROM staged_clients s
),
client_ranked AS (
  SELECT *, CASE WHEN client_num IS NOT NULL THEN row_number() OVER (
      PARTITION BY client_num ORDER BY recu_le DESC, {_C_ORDER}, fichier ASC NULLS LAST) END AS rang
  FROM client_rows
),
client_flagged AS (
  SELECT *, CASE
      WHEN client_num IS NULL THEN 'invalid_id'
      WHEN rang > 1 THEN 'superseded'
      WHEN c_nom IS NULL OR c_prenom IS NULL OR c_segment IS NULL THEN 'missing_value'
      WHEN length(c_nom) > 100 OR length(c_prenom) > 100 OR length(c_genre) > 10 OR length(c_email) > 150
        OR length(c_telephone) > 20 OR length(c_ville) > 100 OR length(c_segment) > 50 THEN 'too_long'
    END AS motif0
  FROM client_ranked
),
client_survivors AS (
  SELECT c_nom AS s_nom, c_prenom AS s_prenom, c_date_naissance AS s_date, min(client_num) AS retenu
  FROM client_flagged WHERE motif0 IS NULL GROUP BY ALL
),
client_classified AS (
  SELECT f.*, s.retenu,
    CASE WHEN f.motif0 IS NOT NULL THEN f.motif0 WHEN f.client_num <> s.retenu THEN 'duplicate_person' END AS motif
  FROM client_flagged f LEFT JOIN client_survivors s
    ON f.motif0 IS NULL AND f.c_nom = s.s_nom AND f.c_prenom = s.s_prenom
   AND f.c_date_naissance IS NOT DISTINCT FROM s.s_date
),
clean_clients AS (
  SELECT client_num AS client_id, c_nom AS nom, c_prenom AS prenom, c_date_naissance AS date_naissance,
         c_genre AS genre, c_email AS email, c_telephone AS telephone, c_ville AS ville, c_segment AS segment
  FROM client_classified WHERE motif IS NULL
),
client_numbers AS (SELECT DISTINCT client_num AS cid FROM client_rows WHERE client_num IS NOT NULL),
txn_rows AS (
  SELECT s.*,
    {_id('transaction_id')} AS tid,
    {_id('client_id')} AS cid,
    trim(nom_agence, ' ') AS c_nom_agence,
    trim(ville_agence, ' ') AS c_ville_agence,
    trim(region_agence, ' ') AS c_region_agence,
    {_date('date_transaction')} AS c_date,
    trim(type_transaction, ' ') AS c_type,
    try_cast(abs({_number('montant')}) AS DECIMAL(12,2)) AS c_montant,
    trim(canal, ' ') AS c_canal,
    trim(statut, ' ') AS c_statut,
    CASE WHEN frais IS NULL THEN CAST(0 AS DECIMAL(8,2)) ELSE try_cast({_number('frais')} AS DECIMAL(8,2)) END AS c_frais
  FROM staged_transactions s
),
txn_ranked AS (
  SELECT *, CASE WHEN tid IS NOT NULL THEN row_number() OVER (
      PARTITION BY tid ORDER BY recu_le DESC, {_T_ORDER}, fichier ASC NULLS LAST) END AS rang
  FROM txn_rows
),
txn_classified AS (
  SELECT *, CASE
      WHEN tid IS NULL OR cid IS NULL THEN 'invalid_id'
      WHEN rang > 1 THEN 'superseded'
      WHEN cid NOT IN (SELECT cid FROM client_numbers) THEN 'orphan_client'
      WHEN cid NOT IN (SELECT client_id FROM clean_clients) THEN 'duplicate_client'
      WHEN c_date IS NULL THEN 'invalid_date'
      WHEN montant IS NULL THEN 'missing_amount'
      WHEN c_montant IS NULL OR c_frais IS NULL OR c_type IS NULL OR c_canal IS NULL OR c_statut IS NULL
        OR c_nom_agence IS NULL OR c_ville_agence IS NULL OR c_region_agence IS NULL THEN 'invalid_value'
      WHEN c_date < DATE '2024-01-01' OR c_date > DATE '2025-12-31' THEN 'out_of_calendar'
    END AS motif
  FROM txn_ranked
),
clean_transactions AS (
  SELECT tid AS transaction_id, cid AS client_id, c_nom_agence AS nom_agence, c_ville_agence AS ville_agence,
         c_region_agence AS region_agence, c_date AS date_transaction, c_type AS type_transaction,
         c_montant AS montant, c_canal AS canal, c_statut AS statut, c_frais AS frais
  FROM txn_classified WHERE motif IS NULL OR motif = 'out_of_calendar'
),
dim_date AS (
  SELECT CAST(date_diff('day', DATE '2024-01-01', d) + 1 AS INTEGER) AS date_id, d AS date_complete,
    CAST(day(d) AS INTEGER) AS jour, CAST(month(d) AS INTEGER) AS mois,
    ['Janvier','Fevrier','Mars','Avril','Mai','Juin','Juillet','Aout','Septembre','Octobre','Novembre','Decembre'][month(d)] AS nom_mois,
    CAST(quarter(d) AS INTEGER) AS trimestre, CAST(year(d) AS INTEGER) AS annee,
    ['Dimanche','Lundi','Mardi','Mercredi','Jeudi','Vendredi','Samedi'][dayofweek(d) + 1] AS jour_semaine,
    dayofweek(d) IN (0, 6) AS est_weekend
  FROM (SELECT CAST(generate_series AS DATE) AS d
        FROM generate_series(DATE '2024-01-01', DATE '2025-12-31', INTERVAL 1 DAY))
),
distinct_branches AS (
  SELECT DISTINCT nom_agence, ville_agence AS ville, region_agence AS region FROM clean_transactions
),
dim_agence AS (
  SELECT CAST(row_number() OVER (ORDER BY nom_agence, ville, region) AS INTEGER) AS agence_id, nom_agence, ville, region
  FROM distinct_branches
),
fact AS (
  SELECT t.transaction_id, t.client_id, a.agence_id,
    CAST(date_diff('day', DATE '2024-01-01', t.date_transaction) + 1 AS INTEGER) AS date_id,
    t.montant, t.type_transaction, t.canal, t.statut, t.frais,
    t.date_transaction, t.nom_agence, t.ville_agence, t.region_agence
  FROM clean_transactions t JOIN dim_agence a
    ON t.nom_agence = a.nom_agence AND t.ville_agence = a.ville AND t.region_agence = a.region
  WHERE t.date_transaction BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'
)
"""

_FACT_COLS = "transaction_id, client_id, agence_id, date_id, montant, type_transaction, canal, statut, frais"


def _q(body: str) -> str:
    return WAREHOUSE_LAYERS + body


STAGING_LOAD_SQL = _q(f"""
SELECT 'staging_clients' AS table_name, count(*) FILTER (WHERE {_C_OK}) AS lignes_inserees,
       count(*) FILTER (WHERE {_C_BAD}) AS lignes_erreur FROM flagged_clients
UNION ALL
SELECT 'staging_transactions', count(*) FILTER (WHERE {_T_OK}), count(*) FILTER (WHERE {_T_BAD})
FROM flagged_transactions
""")

INGEST_REPORT_SQL = _q(f"""
SELECT 'staging_clients' AS table_name, fichier, count(*) AS lignes_recues,
       count(*) FILTER (WHERE {_C_OK}) AS lignes_inserees, count(*) FILTER (WHERE {_C_BAD}) AS lignes_erreur,
       min(recu_le) AS premier_recu_le, max(recu_le) AS dernier_recu_le
FROM flagged_clients GROUP BY fichier
UNION ALL
SELECT 'staging_transactions', fichier, count(*), count(*) FILTER (WHERE {_T_OK}),
       count(*) FILTER (WHERE {_T_BAD}), min(recu_le), max(recu_le)
FROM flagged_transactions GROUP BY fichier
""")

STAGING_ROW_COUNTS_SQL = _q("""
SELECT 'staging_clients' AS table_name, count(*) AS nb_lignes FROM staged_clients
UNION ALL SELECT 'staging_transactions', count(*) FROM staged_transactions
""")

RAW_GENDER_FREQUENCIES_SQL = _q("SELECT genre, count(*) AS nb_occurences FROM staged_clients GROUP BY genre")

EMAIL_QUALITY_SQL = _q("""
SELECT count(*) AS total_clients,
       count(*) FILTER (WHERE email IS NULL OR email = '') AS emails_vides,
       count(*) FILTER (WHERE email LIKE '%@' AND email NOT LIKE '%@%.%') AS emails_invalides
FROM staged_clients
""")

TRANSACTION_QUALITY_SQL = _q(f"""
SELECT count(*) AS total_transactions,
       count(*) FILTER (WHERE date_transaction IS NOT NULL AND ({_date('date_transaction')}) IS NULL) AS dates_invalides,
       count(*) FILTER (WHERE regexp_full_match(trim(montant, ' '), '-[0-9]+([.][0-9]+)?')
                          AND regexp_matches(montant, '[1-9]')) AS montants_negatifs
FROM staged_transactions
""")

RAW_ORPHANS_SQL = _q("""
SELECT count(*) AS transactions_orphelines FROM staged_transactions t
WHERE t.client_id IS NULL OR t.client_id NOT IN (SELECT client_id FROM staged_clients WHERE client_id IS NOT NULL)
""")

NORMALIZE_TEXT_SQL = _q("""
SELECT client_id, c_nom AS nom, c_prenom AS prenom, c_ville AS ville, c_telephone AS telephone, c_segment AS segment
FROM client_rows
""")

PARSE_DATES_SQL = _q(f"""
SELECT brut, {_date('brut')} AS date_parsee FROM (
  SELECT date_naissance AS brut FROM staged_clients UNION SELECT date_transaction FROM staged_transactions
) WHERE brut IS NOT NULL
""")

STANDARDIZE_GENDER_SQL = _q("""
SELECT DISTINCT genre AS genre_brut, c_genre AS genre FROM client_rows
""")

VALIDATE_EMAIL_SQL = _q("""
SELECT DISTINCT email AS email_brut, c_email AS email FROM client_rows WHERE email IS NOT NULL
""")

NORMALIZE_MONEY_SQL = _q(f"""
SELECT brut, try_cast(abs({_number('brut')}) AS DECIMAL(12,2)) AS montant,
       CASE WHEN brut IS NULL THEN CAST(0 AS DECIMAL(8,2)) ELSE try_cast({_number('brut')} AS DECIMAL(8,2)) END AS frais
FROM (SELECT montant AS brut FROM staged_transactions UNION SELECT frais FROM staged_transactions)
""")

DEDUP_CLIENTS_SQL = _q("""
SELECT client_num AS client_id, retenu AS client_id_retenu FROM client_classified WHERE motif = 'duplicate_person'
""")

CLEAN_CLIENTS_SQL = _q("SELECT * FROM clean_clients")

REJECTED_CLIENTS_SQL = _q("SELECT client_id, fichier, recu_le, motif FROM client_classified WHERE motif IS NOT NULL")

DROP_ORPHANS_SQL = _q("""
SELECT tid AS transaction_id, cid AS client_id, fichier, recu_le FROM txn_rows
WHERE tid IS NOT NULL AND cid IN (SELECT client_id FROM clean_clients)
""")

CLEAN_TRANSACTIONS_SQL = _q("SELECT * FROM clean_transactions")

REJECTED_TRANSACTIONS_SQL = _q("""
SELECT transaction_id, fichier, recu_le, motif FROM txn_classified WHERE motif IS NOT NULL
""")

CLEANING_FUNNEL_SQL = _q("""
SELECT 'Clients avant nettoyage' AS etape, count(*) AS nb FROM staged_clients
UNION ALL SELECT 'Clients après nettoyage', count(*) FROM clean_clients
UNION ALL SELECT 'Transactions avant nettoyage', count(*) FROM staged_transactions
UNION ALL SELECT 'Transactions après nettoyage', count(*) FROM clean_transactions
""")

CLEAN_GENDER_FREQUENCIES_SQL = _q("SELECT genre, count(*) AS nb_occurences FROM clean_clients GROUP BY genre")

CLEAN_AMOUNT_STATS_SQL = _q(f"""
SELECT min(montant) AS montant_min, max(montant) AS montant_max,
       CASE WHEN count(*) > 0 THEN {_mean('sum(montant)', 'count(*)')} END AS montant_moyen
FROM clean_transactions
""")

REMAINING_ORPHANS_SQL = _q("""
SELECT count(*) AS orphelines_restantes FROM clean_transactions
WHERE client_id NOT IN (SELECT client_id FROM clean_clients)
""")

DIM_DATE_SQL = _q("SELECT * FROM dim_date")

DIM_CLIENT_SQL = CLEAN_CLIENTS_SQL

DISTINCT_BRANCHES_SQL = _q("SELECT * FROM distinct_branches")

DIM_AGENCE_SQL = _q("SELECT * FROM dim_agence")

FACT_TRANSACTIONS_SQL = _q(f"SELECT {_FACT_COLS} FROM fact")

STAR_SAMPLE_SQL = _q("""
SELECT f.transaction_id, c.nom || ' ' || c.prenom AS client, c.segment, a.nom_agence, a.region,
       d.date_complete, d.nom_mois, d.trimestre, f.montant, f.type_transaction, f.canal, f.statut, f.frais
FROM fact f JOIN clean_clients c ON f.client_id = c.client_id
JOIN dim_agence a ON f.agence_id = a.agence_id JOIN dim_date d ON f.date_id = d.date_id
ORDER BY f.transaction_id LIMIT 10
""")

TABLE_PREVIEW_SQL = _q(f"SELECT {_FACT_COLS} FROM fact ORDER BY transaction_id LIMIT 5")

WAREHOUSE_ROW_COUNTS_SQL = _q("""
SELECT 'dim_date' AS table_name, count(*) AS nb_lignes FROM dim_date
UNION ALL SELECT 'dim_client', count(*) FROM clean_clients
UNION ALL SELECT 'dim_agence', count(*) FROM dim_agence
UNION ALL SELECT 'fact_transactions', count(*) FROM fact
""")

WAREHOUSE_REFRESH_SQL = WAREHOUSE_ROW_COUNTS_SQL

TABLE_ROW_COUNT_SQL = _q("""
SELECT 'staging_clients' AS table_name, count(*) AS nb_lignes FROM staged_clients
UNION ALL SELECT 'staging_transactions', count(*) FROM staged_transactions
UNION ALL SELECT 'staging_clients_clean', count(*) FROM clean_clients
UNION ALL SELECT 'staging_transactions_clean', count(*) FROM clean_transactions
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_client', count(*) FROM clean_clients
UNION ALL SELECT 'dim_agence', count(*) FROM dim_agence
UNION ALL SELECT 'fact_transactions', count(*) FROM fact
""")

CHECK_UNIQUE_SQL = _q("""
SELECT 'staging_clients' AS table_name, 'client_id' AS column_name, CAST(client_num AS VARCHAR) AS value, count(*) AS nb
FROM client_rows WHERE client_num IS NOT NULL GROUP BY client_num HAVING count(*) > 1
UNION ALL
SELECT 'staging_transactions', 'transaction_id', CAST(tid AS VARCHAR), count(*)
FROM txn_rows WHERE tid IS NOT NULL GROUP BY tid HAVING count(*) > 1
UNION ALL
SELECT 'fact_transactions', 'transaction_id', CAST(transaction_id AS VARCHAR), count(*)
FROM fact GROUP BY transaction_id HAVING count(*) > 1
""")

CHECK_FOREIGN_KEYS_SQL = _q("""
SELECT 'fk_client' AS constraint_name, count(*) FILTER (WHERE client_id NOT IN (SELECT client_id FROM clean_clients)) AS nb_violations FROM fact
UNION ALL SELECT 'fk_agence', count(*) FILTER (WHERE agence_id NOT IN (SELECT agence_id FROM dim_agence)) FROM fact
UNION ALL SELECT 'fk_date', count(*) FILTER (WHERE date_id NOT IN (SELECT date_id FROM dim_date)) FROM fact
""")

_CLIENT_RULES = [
    ("nom", "not_null"), ("nom", "max_length", 100), ("prenom", "not_null"), ("prenom", "max_length", 100),
    ("genre", "max_length", 10), ("email", "max_length", 150), ("telephone", "max_length", 20),
    ("ville", "max_length", 100), ("segment", "not_null"), ("segment", "max_length", 50),
]
_AGENCE_RULES = [
    ("nom_agence", "not_null"), ("nom_agence", "max_length", 150), ("ville", "not_null"),
    ("ville", "max_length", 100), ("region", "not_null"), ("region", "max_length", 100),
]
_FACT_RULES = [
    ("client_id", "not_null"), ("agence_id", "not_null"), ("date_id", "not_null"), ("montant", "not_null"),
    ("type_transaction", "not_null"), ("type_transaction", "max_length", 50), ("canal", "not_null"),
    ("canal", "max_length", 30), ("statut", "not_null"), ("statut", "max_length", 20),
]


def _rules(table: str, source: str, rules, prefix: str = "") -> list[str]:
    parts = []
    for r in rules:
        col = prefix + r[0]
        cond = f"{col} IS NULL" if r[1] == "not_null" else f"length(CAST({col} AS VARCHAR)) > {r[2]}"
        parts.append(
            f"SELECT '{table}' AS table_name, '{r[0]}' AS column_name, '{r[1]}' AS rule, "
            f"count(*) FILTER (WHERE {cond}) AS nb_violations FROM {source}"
        )
    return parts


CHECK_COLUMNS_SQL = _q(
    "\nUNION ALL\n".join(
        _rules("dim_client", "(SELECT * FROM client_rows WHERE client_num IS NOT NULL) x", _CLIENT_RULES, "c_")
        + _rules("dim_agence", "dim_agence", _AGENCE_RULES)
        + _rules("fact_transactions", "fact", _FACT_RULES)
    )
)

CSV_EXPORT_SQL = _q("""
SELECT CAST(client_id AS VARCHAR) AS client_id, nom, prenom, strftime(date_naissance, '%Y-%m-%d') AS date_naissance,
       genre, email, telephone, ville, segment FROM clean_clients
""")

SEGMENT_TOTALS_SQL = _q(f"""
SELECT c.segment, count(*) AS nb_transactions, CAST(sum(f.montant) AS DECIMAL(18,2)) AS montant_total,
       {_mean('sum(f.montant)', 'count(*)')} AS montant_moyen, CAST(sum(f.frais) AS DECIMAL(18,2)) AS frais_total
FROM fact f JOIN clean_clients c ON f.client_id = c.client_id GROUP BY c.segment
""")

BRANCH_PERFORMANCE_SQL = _q(f"""
SELECT a.region, a.nom_agence, count(*) AS nb_transactions, CAST(sum(f.montant) AS DECIMAL(18,2)) AS montant_total,
       {_mean('sum(f.montant)', 'count(*)')} AS montant_moyen, count(DISTINCT f.client_id) AS nb_clients_uniques
FROM fact f JOIN dim_agence a ON f.agence_id = a.agence_id GROUP BY a.region, a.nom_agence
""")

MONTHLY_TREND_SQL = _q(f"""
SELECT d.annee, d.mois, d.nom_mois, count(*) AS nb_transactions, CAST(sum(f.montant) AS DECIMAL(18,2)) AS montant_total,
       {_mean('sum(f.montant)', 'count(*)')} AS montant_moyen
FROM fact f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.annee, d.mois, d.nom_mois
""")

TYPE_CHANNEL_SHARE_SQL = _q(f"""
SELECT type_transaction, canal, count(*) AS nb_transactions, CAST(sum(montant) AS DECIMAL(18,2)) AS montant_total,
       {_pct('count(*)', '(SELECT count(*) FROM fact)')} AS pourcentage
FROM fact GROUP BY type_transaction, canal
""")

TOP_CLIENTS_SQL = _q("""
SELECT c.client_id, c.nom || ' ' || c.prenom AS client, c.segment, c.ville, t.nb_transactions,
       CAST(t.montant_total AS DECIMAL(18,2)) AS montant_total, CAST(t.frais_total AS DECIMAL(18,2)) AS frais_total
FROM (SELECT client_id, count(*) AS nb_transactions, sum(montant) AS montant_total, sum(frais) AS frais_total
      FROM fact GROUP BY client_id ORDER BY montant_total DESC, client_id LIMIT 10) t
JOIN clean_clients c ON c.client_id = t.client_id
""")

WEEKDAY_VS_WEEKEND_SQL = _q(f"""
SELECT CASE WHEN d.est_weekend THEN 'Weekend' ELSE 'Semaine' END AS periode, count(*) AS nb_transactions,
       CAST(sum(f.montant) AS DECIMAL(18,2)) AS montant_total, {_mean('sum(f.montant)', 'count(*)')} AS montant_moyen
FROM fact f JOIN dim_date d ON f.date_id = d.date_id GROUP BY d.est_weekend
""")

QUARTERLY_BY_REGION_SQL = _q("""
SELECT d.annee, d.trimestre, a.region, count(*) AS nb_transactions, CAST(sum(f.montant) AS DECIMAL(18,2)) AS montant_total
FROM fact f JOIN dim_date d ON f.date_id = d.date_id JOIN dim_agence a ON f.agence_id = a.agence_id
GROUP BY d.annee, d.trimestre, a.region
""")

FAILURE_RATE_BY_CHANNEL_SQL = _q(f"""
SELECT canal, count(*) AS total, count(*) FILTER (WHERE statut = 'Echouee') AS nb_echecs,
       {_pct("count(*) FILTER (WHERE statut = 'Echouee')", 'count(*)')} AS taux_echec_pct
FROM fact GROUP BY canal
""")

_AGE = (
    "(year(DATE '2026-01-01') - year(c.date_naissance) - CASE WHEN month(DATE '2026-01-01') < month(c.date_naissance) "
    "OR (month(DATE '2026-01-01') = month(c.date_naissance) AND day(DATE '2026-01-01') < day(c.date_naissance)) "
    "THEN 1 ELSE 0 END)"
)
_BAND = (
    f"CASE WHEN {_AGE} < 25 THEN '18-24' WHEN {_AGE} < 35 THEN '25-34' WHEN {_AGE} < 50 THEN '35-49' "
    f"WHEN {_AGE} < 65 THEN '50-64' ELSE '65+' END"
)

AGE_BANDS_SQL = _q(f"""
SELECT {_BAND} AS tranche_age, count(*) AS nb_transactions, {_mean('sum(f.montant)', 'count(*)')} AS montant_moyen,
       CAST(sum(f.montant) AS DECIMAL(18,2)) AS montant_total
FROM fact f JOIN clean_clients c ON f.client_id = c.client_id
WHERE c.date_naissance IS NOT NULL GROUP BY 1
""")

BRANCH_RANKING_SQL = _q("""
SELECT a.nom_agence, a.region, CAST(sum(f.montant) AS DECIMAL(18,2)) AS montant_total, count(*) AS nb_transactions,
       CAST(rank() OVER (ORDER BY sum(f.montant) DESC) AS BIGINT) AS rang_montant,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS BIGINT) AS rang_volume
FROM fact f JOIN dim_agence a ON f.agence_id = a.agence_id GROUP BY a.nom_agence, a.region
""")


def by_query() -> dict[str, str]:
    """Every reference query, keyed by the job it checks (constant name without ``_SQL``, lower case)."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str) and re.match(r"^[A-Z0-9_]+$", name)
    }
