"""DuckDB fragments used by the reference SQL of the jobs (registry date rule, tokens, months)."""

from trialgrid.functions.dates import months_between_sql, registry_date_sql

START = registry_date_sql("start_date")
COMPLETION = registry_date_sql("completion_date")
LAST_UPDATE = registry_date_sql("last_update_posted")

# Condition tokens of every trials row: split on '|', drop empty pieces, lower-case, strip spaces.
TOKENS = (
    "SELECT trim(lower(p), ' ') AS Condition FROM "
    "(SELECT unnest(string_split(conditions, '|')) AS p FROM trials WHERE conditions IS NOT NULL) "
    "WHERE p <> ''"
)

# Rows with a valid date pair and their length in months.
DURATIONS = (
    "SELECT nct_number, s AS start_date, e AS completion_date, study_type, conditions, "
    f"{months_between_sql('e', 's')} AS duration_months "
    f"FROM (SELECT *, {START} AS s, {COMPLETION} AS e FROM trials) WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s"
)

TRIALS_COLUMNS = (
    "nct_number", "study_title", "acronym", "study_status", "conditions", "interventions", "sponsor",
    "collaborators", "enrollment", "funder_type", "study_type", "study_design", "phases", "start_date",
    "completion_date", "last_update_posted",
)

# One current row per study of the snapshot; remaining ties go to the smallest whole row (nulls last).
SNAPSHOT_DEDUP = (
    "SELECT * EXCLUDE (__rn) FROM (SELECT *, row_number() OVER (PARTITION BY nct_number ORDER BY "
    f"{LAST_UPDATE} DESC NULLS LAST, study_status ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in TRIALS_COLUMNS)
    + ") AS __rn FROM trials) WHERE __rn = 1"
)


def current_trials(*columns: str) -> str:
    """The current row per study as a report on ``columns`` sees it: remaining ties go to the smallest of
    the values that it reads (nulls last)."""
    needed = dict.fromkeys(("nct_number", "study_status", "last_update_posted", *columns))
    return (f"SELECT {', '.join(needed)} FROM (SELECT *, row_number() OVER (PARTITION BY nct_number ORDER BY "
            f"{LAST_UPDATE} DESC NULLS LAST, study_status ASC NULLS LAST, "
            + ", ".join(f"{c} ASC NULLS LAST" for c in needed) + ") AS __rn FROM trials) WHERE __rn = 1")


# Live studies rebuilt from the change feed.
CURRENT_STATE = (
    "SELECT nct_number, update_id AS last_update_id, revision, posted_at, study_status, study_type, conditions, "
    "sponsor, enrollment, start_date, completion_date FROM (SELECT *, row_number() OVER (PARTITION BY nct_number "
    "ORDER BY posted_at DESC, revision DESC, update_id DESC) AS __rn FROM trial_updates) "
    "WHERE __rn = 1 AND action <> 'DELETE'"
)

# Java's Unicode white space class, written for DuckDB's regular expressions.
WHITE_SPACE = r"[\s\p{Z}\x{0085}\x{000B}]"


def canonical(expr: str) -> str:
    """Unicode white space runs made one space, outer white space removed, lower-cased."""
    folded = f"regexp_replace({expr}, '{WHITE_SPACE}+', ' ', 'g')"
    return f"lower(regexp_replace({folded}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g'))"


def outer_trimmed(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


# Non-empty raw pieces of the conditions lists.
PIECES = (
    "SELECT p FROM (SELECT unnest(string_split(conditions, '|')) AS p FROM trials WHERE conditions IS NOT NULL) "
    "WHERE p <> ''"
)
