"""DuckDB SQL equivalents of the jobs in ``labels``."""

from rimcast.plans.common_sql import SEASON_YEAR, with_ctes
from rimcast.plans.ratings_sql import RATING_TERMS


def name_key_sql(name_col: str) -> str:
    """Build a join key expression: the alias for a name's first word, or else the name without Latin accents."""
    unaccented = rf"""array_to_string(list_transform(regexp_extract_all({name_col}, '(?s).'), lambda letter:
        CASE WHEN regexp_matches(letter, '\p{{Latin}}') THEN strip_accents(letter) ELSE letter END), '')"""
    normalized = rf"translate(regexp_replace({unaccented}, '(\p{{Latin}})\pM+', '\1', 'g'), 'øłđðıØŁĐÐ', 'olddiOLDD')"
    for letter, replacement in zip(
        "ßæœþÆŒÞ", ("ss", "ae", "oe", "th", "AE", "OE", "Th")
    ):
        normalized = f"replace({normalized}, '{letter}', '{replacement}')"
    alias = f"(SELECT full_name FROM name_aliases WHERE first_word = split_part({name_col}, ' ', 1))"
    return f"coalesce({alias}, {normalized}, {name_col})"


_SNIPPET_TEXT = r"""trim(regexp_replace(array_to_string(list_transform(
    regexp_extract_all(regexp_replace(snippet, '<[^>]*>', '', 'g'), '(?s)&#?\w+;|.'), lambda piece: CASE
        WHEN piece ILIKE '&#x%' THEN chr(CAST('0x' || piece[4:-2] AS INTEGER))
        WHEN piece LIKE '&#%' THEN chr(CAST(piece[3:-2] AS INTEGER))
        ELSE coalesce(MAP {'&amp;': '&', '&quot;': '"', '&lt;': '<', '&gt;': '>', '&nbsp;': ' '}[piece], piece)
    END), ''), '[\s\pZ]+', ' ', 'g'))"""

_PAGES = r"""
SELECT *, CAST(coalesce(len(regexp_extract_all(shown, '(?i)<table(\s[^>]*)?>')), 0) AS INTEGER) AS n_tables,
    CASE
        WHEN season_year = 1999 OR season_year NOT BETWEEN 1996 AND 2023 THEN 'skipped_year'
        WHEN html IS NULL THEN 'no_html'
        WHEN n_tables < 3 THEN 'too_few_tables'
        ELSE 'ok'
    END AS status
FROM (
    SELECT *, regexp_replace(html, '(?is)<!--.*?(-->|$)|<script\b.*?(</script>|$)', '', 'g') AS shown
    FROM roster_pages
)"""

_ROSTER_CELLS = with_ctes(
    f"""FROM (SELECT *, {_SNIPPET_TEXT} AS raw_name FROM first_cells)
    WHERE raw_name NOT IN ('', 'Reserves', 'Team Totals')""",
    rosters=rf"""
    SELECT page_id, season_year, table_no, regexp_split_to_array(regexp_replace(
        regexp_split_to_array(shown, '(?i)<table(\s[^>]*)?>')[table_no + 1],
        '(?is)<thead\b.*?(</thead>|$)|</table>.*', '', 'g'), '(?i)<tr(\s[^>]*)?>')[2:] AS table_rows
    FROM (SELECT *, unnest([2, 3]) AS table_no FROM ({_PAGES}) WHERE status = 'ok')""",
    first_cells=r"""
    SELECT page_id, season_year, table_no, CAST(generate_subscripts(table_rows, 1) AS INTEGER) AS row_no,
        regexp_extract(unnest(table_rows), '(?is)<t[hd](?:\s[^>]*)?>(.*?)(?:</t[hd]>|$)', 1) AS snippet
    FROM rosters""",
)

_NOTE_LINKS = with_ctes(
    f"FROM (SELECT *, {_SNIPPET_TEXT} AS raw_name FROM links) WHERE raw_name != ''",
    notes=rf"""
    SELECT page_id, season_year, regexp_extract_all(
        list_filter(regexp_extract_all(shown, '(?is)<li\b.*?(</li>|$)'),
            lambda item: contains(item, 'Did not play'))[1],
        '(?is)(<a(?:\s[^>]*)?>.*?)(?:</a>|$)', 1) AS snippets
    FROM ({_PAGES}) WHERE status = 'ok'""",
    links="""
    SELECT page_id, season_year, CAST(generate_subscripts(snippets, 1) AS INTEGER) AS link_no,
        unnest(snippets) AS snippet
    FROM notes""",
)

ROSTER_NAMES = f"SELECT * EXCLUDE (snippet) FROM ({_ROSTER_CELLS})"

DID_NOT_PLAY_NAMES = f"SELECT * EXCLUDE (snippet) FROM ({_NOTE_LINKS})"

SELECTION_LABELS = with_ctes(
    f"SELECT DISTINCT {name_key_sql('raw_name')} AS player_name, season_year FROM mentions",
    mentions=f"FROM ({ROSTER_NAMES}) UNION ALL BY NAME FROM ({DID_NOT_PLAY_NAMES})",
)

ROSTER_PAGE_AUDIT = with_ctes(
    f"""
    SELECT page_id, season_year, status, n_tables,
        (SELECT CAST(count(*) AS INTEGER) FROM listed WHERE listed.page_id = page.page_id) AS n_roster_names,
        (SELECT CAST(count(*) AS INTEGER) FROM noted WHERE noted.page_id = page.page_id) AS n_note_names,
        CASE WHEN html IS NOT NULL THEN nullif(min(page_id) OVER (PARTITION BY season_year, html), page_id) END
            AS copy_of
    FROM ({_PAGES}) page""",
    listed=ROSTER_NAMES,
    noted=DID_NOT_PLAY_NAMES,
)

PLAYER_NAME_KEYS = f"""
SELECT player_name, {name_key_sql("player_name")} AS name_key,
    split_part(player_name, ' ', 1) IN (SELECT first_word FROM name_aliases) AS aliased
FROM (SELECT DISTINCT player_name FROM player_totals WHERE player_name IS NOT NULL)"""

APPEARANCES = """
SELECT player_name, CAST(count(*) AS INTEGER) AS appearances, list(season_year ORDER BY season_year) AS season_years
FROM (SELECT DISTINCT * FROM selections) GROUP BY player_name"""

APPEARANCE_LEADERBOARD = f"""
SELECT *, row_number() OVER (ORDER BY appearances DESC, player_name) AS place FROM ({APPEARANCES})"""

_PLAYERS = f"SELECT player_id, season, player_name, {SEASON_YEAR} AS season_year FROM player_totals"
_RATED_PLAYERS = f"SELECT player_id, season, player_name, {SEASON_YEAR} AS season_year FROM ({RATING_TERMS})"

UNMATCHED_LABELS = with_ctes(
    f"""
    SELECT DISTINCT player_name, season_year, CASE
        WHEN NOT EXISTS (FROM players p WHERE p.season_year = s.season_year) THEN 'no_season'
        WHEN EXISTS (FROM players p WHERE p.season_year = s.season_year AND p.player_name = s.player_name)
            THEN 'not_rated'
        ELSE 'unknown_name'
    END AS reason
    FROM selections s ANTI JOIN ({_RATED_PLAYERS}) USING (player_name, season_year)""",
    players=_PLAYERS,
)

# DuckDB's edit distance counts bytes, so each pair is first re-encoded with one ASCII character per code point.
LABEL_NAME_SUGGESTIONS = with_ctes(
    """
    FROM (
        SELECT label_name, season_year, player_id, season, player_name,
            CAST(levenshtein(translate(probe, letters, codes), translate(word, letters, codes)) AS INTEGER) AS distance
        FROM pairs
    ) WHERE distance <= 2""",
    probes=f"""
    SELECT DISTINCT player_name AS label_name, season_year, lower({name_key_sql("player_name")}) AS probe
    FROM selections ANTI JOIN ({_PLAYERS}) USING (player_name, season_year)""",
    words=f"SELECT *, lower({name_key_sql('player_name')}) AS word FROM ({_PLAYERS}) WHERE player_name IS NOT NULL",
    pairs="""
    SELECT *, coalesce(array_to_string(list_distinct(regexp_extract_all(probe || word, '(?s).')), ''), '') AS letters,
        array_to_string(list_transform(range(1, 128), lambda code: chr(CAST(code AS INTEGER))), '') AS codes
    FROM probes JOIN words USING (season_year) WHERE abs(length(probe) - length(word)) <= 2""",
)

NAMESAKE_COLLISIONS = f"""
SELECT player_id, season, player_name, count(*) OVER alike AS namesakes, player_id = max(player_id) OVER alike AS kept,
    EXISTS (FROM selections s WHERE s.player_name = r.player_name AND s.season_year = r.season_year) AS name_selected
FROM ({_RATED_PLAYERS}) r WINDOW alike AS (PARTITION BY player_name, season) QUALIFY namesakes > 1"""

LABEL_LINK_AUDIT = with_ctes(
    """
    SELECT labels.*, linked.player_name AS linked_name, matched_id,
        CASE
            WHEN linked_id IS NULL THEN 'no_link'
            WHEN linked.player_id IS NULL THEN 'unknown_player'
            WHEN matched_id = linked_id THEN 'right'
            ELSE IF(matched_id IS NULL, 'missed', 'wrong_player')
        END AS verdict
    FROM labels
    LEFT JOIN (SELECT season_year, player_name AS label_name, max(player_id) AS matched_id FROM players GROUP BY ALL)
        USING (season_year, label_name)
    LEFT JOIN players linked ON linked.season_year = labels.season_year AND linked.player_id = linked_id""",
    players=f"SELECT player_id, player_name, {SEASON_YEAR} AS season_year FROM player_totals",
    labels=rf"""
    SELECT DISTINCT season_year, {name_key_sql("raw_name")} AS label_name, CAST('0x' || nullif(regexp_extract(
        regexp_extract(snippet, '(?i)<a(\s[^>]*)?>'),
        '\s(?i:href)\s*=\s*["'']?/people/([[:xdigit:]]{{1,15}})\.html["''\s>]', 1
    ), '') AS BIGINT) AS linked_id
    FROM (FROM ({_ROSTER_CELLS}) UNION ALL BY NAME FROM ({_NOTE_LINKS}))""",
)
