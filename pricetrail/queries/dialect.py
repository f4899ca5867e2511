"""DuckDB SQL fragments shared across query definitions."""

# Unicode whitespace.
_WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
WHITESPACE_PATTERN = f"[{_WHITESPACE_CHARS}]"


def words(expr: str) -> str:
    return f"regexp_extract_all(coalesce({expr}, ''), '[^{_WHITESPACE_CHARS}]+')"


def parse_whole_number(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def day(timestamp: str) -> str:
    return f"CAST({timestamp} AT TIME ZONE 'UTC' AS DATE)"


def week(timestamp: str) -> str:
    return f"CAST(date_trunc('week', {day(timestamp)}) AS DATE)"


def title_features(title: str) -> str:
    """Build a SELECT list that extracts brand, Ti flag, VRAM size and series from a title."""
    brands = ("MSI", "Palit", "Gigabyte", "ASUS", "INNO3D", "KFA2", "ZOTAC", "Colorful")
    when_clauses = " ".join(
        f"WHEN contains(lower({title}), '{b.lower()}') THEN '{b}'" for b in brands
    )
    return f"""
        CASE {when_clauses} ELSE 'Other' END AS brand,
        list_contains({words(f"lower({title})")}, 'ti')::INT AS is_ti,
        coalesce(try_cast(regexp_extract({title}, '([0-9]+){WHITESPACE_PATTERN}*ГБ', 1) AS INT), 8) AS vram_gb,
        coalesce(nullif(regexp_extract({title}, '4060|5070|5080|5090'), ''), 'Unknown') AS series
    """


def matches_request(title: str, request_alias: str) -> str:
    """Build a predicate that checks a title for the requested brand and VRAM, ignoring case."""
    lower_title = f"lower(coalesce({title}, ''))"
    brand_match, vram_match = (
        f"contains({lower_title}, lower({request_alias}.{column}))"
        for column in ("brand", "vram")
    )
    return f"{brand_match} AND {vram_match}"


def numbered_runs(relation: str, partition_key: str, value_col: str) -> str:
    """Build a gaps-and-islands query whose ``run_no`` increments when a key's value changes."""
    return f"""
        SELECT *, (1 + sum(changed::INT) OVER w)::INT AS run_no
        FROM (
            SELECT *, row_number() OVER v > 1 AND {value_col} IS DISTINCT FROM lag({value_col}) OVER v
                      AS changed
            FROM {relation} WINDOW v AS (PARTITION BY {partition_key} ORDER BY parsed_at, obs_id))
        WINDOW w AS (PARTITION BY {partition_key} ORDER BY parsed_at, obs_id)
    """


LATEST_OBSERVATION_TIME = "(SELECT max(parsed_at) FROM price_history)"
PRICED_OBSERVATIONS = "(SELECT * FROM price_history WHERE price IS NOT NULL)"
PRODUCT_WINDOW = "(PARTITION BY product_id ORDER BY parsed_at, obs_id)"
