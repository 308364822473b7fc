"""DuckDB SQL fragments shared across queries."""


def last_value(name: str) -> str:
    return f"list_filter(pairs, lambda p: p.name = '{name}')[-1].value"


def field(name: str) -> str:
    return f"nullif({last_value(name)}, '')"


def int32(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN try_cast({text} AS INTEGER) END"


def parse_digits(text: str, max_digits: int) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,{max_digits}}}') THEN try_cast({text} AS BIGINT) END"


def parse_suffixed_number(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+([kKmMgG][iI]?)?[bB]?') THEN try_cast(
        try_cast(regexp_extract({text}, '[+-]?[0-9]+') AS BIGINT)::HUGEINT * pow(
            if(contains(lower({text}), 'i'), 1024, 1000),
            coalesce(list_position(['k', 'm', 'g'], regexp_extract(lower({text}), '[kmg]')), 0)
        )::HUGEINT AS BIGINT) END"""


def float_div(dividend: str, divisor: str) -> str:
    return f"coalesce(printf('%f', ({parse_suffixed_number(dividend)})::DOUBLE / nullif({parse_suffixed_number(divisor)}, 0)), 'NaN')"


def tag_set(tags: str) -> str:
    return f"list_sort(list_distinct(coalesce({tags}, [])))"


def epoch_seconds(timestamp: str) -> str:
    return f"epoch_ms(date_trunc('second', {timestamp})) // 1000"


def iso_date(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%SZ')"


def classic_date(timestamp: str) -> str:
    return f"strftime({timestamp}, '%b ') || lpad(day({timestamp})::VARCHAR, 2, ' ') || strftime({timestamp}, ' %H:%M:%S')"


def xml_escape(text: str) -> str:
    return f"""coalesce({text}, '').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;')
        .replace('"', '&quot;').replace('''', '&#39;')"""


def escape_entry_text(text: str) -> str:
    """XML-escape feed text, also encoding control characters as character references."""
    return f"""coalesce(array_to_string(list_transform(regexp_extract_all({xml_escape(text)}, '(?s).'), lambda c: if(
        (ord(c) BETWEEN 1 AND 31 OR ord(c) BETWEEN 127 AND 159) AND ord(c) NOT IN (9, 10, 13, 133),
        printf('&#x%x;', ord(c)), c)), ''), '')"""


def count_line_feeds(text: str) -> str:
    return f"(len(string_split(coalesce({text}, ''), chr(10))) - 1)"


def tokens(text: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '[^[:space:]]+')"


def crc32(text: str) -> str:
    """Compute the CRC-32 checksum using the bitwise algorithm."""
    return f"""xor(4294967295, list_reduce(
        list_prepend(4294967295, list_transform(regexp_extract_all(hex({text}), '..'), lambda h: ('0x' || h)::BIGINT)),
        lambda total, octet: list_reduce(
            list_prepend(xor(total, octet), range(8)), lambda v, i: xor(v >> 1, (v & 1) * 3988292384))))"""


def color(index: str) -> str:
    """Compute the hex legend color for an index using six-sector HSV-to-RGB conversion."""
    return f"""list_transform([({index} * 0.618033988749895::DOUBLE) % 1 * 6], lambda h: array_to_string(
        list_transform(
            [[0, 1 - h % 1, 1], [h % 1, 0, 1], [1, 0, 1 - h % 1], [1, h % 1, 0], [1 - h % 1, 1, 0], [0, 1, h % 1]]
                [floor(h)::INTEGER + 1],
            lambda dim: printf('%02X', floor(0.95::DOUBLE * (1 - 0.95::DOUBLE * dim) * 255)::INTEGER)),
        ''))[1]"""


def render(template: str) -> str:
    """Render a template column against the ``log_messages`` columns in scope."""
    return rf"""coalesce(array_to_string(list_transform(
        regexp_extract_all({template}, '(?s)\$\{{[^}}]+\}}|.'),
        lambda piece: CASE WHEN length(piece) = 1 THEN piece ELSE coalesce(CASE piece[3:-2]
            WHEN 'HOST' THEN host WHEN 'SOURCE' THEN source WHEN 'PROGRAM' THEN program
            WHEN 'PID' THEN pid WHEN 'MESSAGE' THEN message
            ELSE list_filter(pairs, lambda p: p.name = piece[3:-2])[-1].value END, '') END), ''), '')"""


def explode_fields(table: str = "log_messages") -> str:
    """Build a subquery with one (msg_id, name, value) row per non-empty field."""
    return f"""(
        SELECT msg_id, p.name, p.value
        FROM (SELECT msg_id, unnest(pairs) AS p, generate_subscripts(pairs, 1) AS i FROM {table})
        QUALIFY i = max(i) OVER (PARTITION BY msg_id, p.name) AND p.name <> '' AND p.value <> '')"""


def json_string_member(name: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN doc ->> '$.{name}' END"
    )


SENT_TIME = "coalesce(stamp, recvd)"
PAYLOAD = render("coalesce(template, '${MESSAGE}')")
ROUTED_MESSAGES = "destinations JOIN log_messages ON list_contains(sources, source)"

READABLE_DOCS = """(
    SELECT DISTINCT object_id, CASE WHEN json_valid(doc) THEN doc END AS doc
    FROM stored_docs WHERE CASE WHEN json_valid(doc) THEN json_type(doc) = 'OBJECT' END)"""

SOCKET_LINES = rf"""
WITH texts AS (
    SELECT socket, string_split(string_agg(payload, '' ORDER BY recvd, frame_id), chr(10)) AS lines
    FROM socket_frames GROUP BY socket
), line_ends AS (
    SELECT socket, row_number() OVER (PARTITION BY socket ORDER BY recvd, frame_id) AS line_no, frame_id, recvd
    FROM (SELECT *, unnest(range({count_line_feeds("payload")})) FROM socket_frames))
SELECT line_ends.*, regexp_replace(line, '\r$', '') AS message
FROM line_ends JOIN (SELECT socket, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts)
USING (socket, line_no)
"""

_REFERENCE = r"%\{([A-Za-z0-9_]+)(:[^}]*)?\}"

DEFINITIONS = r"""(
    SELECT *, count(*) OVER (PARTITION BY name) AS definitions
    FROM (
        SELECT regexp_extract(line_text, '[^ \t]+') AS name,
               regexp_replace(line_text, '^[ \t]*[^ \t]*[ \t]*', '') AS expression, origin, line_id
        FROM pattern_lines)
    WHERE name <> '' AND name[1] <> '#' AND expression <> ''
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY origin = 'custom' DESC, line_id DESC) = 1)"""


def _expand_references(pattern: str) -> str:
    """Expand pattern references using the ``known`` map. Evaluates to null if any is unresolved."""
    return rf"""list_reduce(
        list_prepend('', list_transform(regexp_extract_all({pattern}, '(?s){_REFERENCE}|.'), lambda piece:
            if(length(piece) = 1, piece, '(?:' || known[regexp_extract(piece, '{_REFERENCE}', 1)] || ')'))),
        lambda so_far, piece: so_far || piece)"""


# Pattern library CTEs. "resolved" has one row per resolvable name and level, starting at that name's depth.
LIBRARY = f"""RECURSIVE resolved(level, name, expanded) AS (
    SELECT 0, name, expression FROM {DEFINITIONS} WHERE NOT regexp_matches(expression, '{_REFERENCE}')
    UNION ALL
    SELECT * FROM (
        SELECT level + 1, name, {_expand_references("expression")} AS expanded
        FROM {DEFINITIONS}, (SELECT max(level) AS level, map(list(name), list(expanded)) AS known FROM resolved)
        WHERE level < (SELECT count(*) FROM pattern_lines))
    WHERE expanded IS NOT NULL
), library AS (SELECT name, min(level) AS depth, any_value(expanded) AS expanded FROM resolved GROUP BY name)"""

# Extends LIBRARY with "rules" (regex is null for invalid rules) and the message CTEs "matches" and "parsed".
RULES = f"""{LIBRARY}, rules AS MATERIALIZED (
    SELECT rule_id, ruleset, pattern_text, CASE WHEN try(regexp_matches('', regex)) IS NOT NULL THEN regex END AS regex
    FROM (SELECT *, {_expand_references("pattern_text")} AS regex
          FROM match_rules, (SELECT map(list(name), list(expanded)) AS known FROM library))
), matches AS NOT MATERIALIZED (
    SELECT ruleset, rule_id, msg_id FROM rules JOIN log_messages ON regexp_matches(coalesce(message, ''), regex)
), parsed AS (
    SELECT * FROM log_messages
    LEFT JOIN (SELECT msg_id, min(rule_id) AS rule_id FROM matches WHERE ruleset = 'main' GROUP BY msg_id)
    USING (msg_id))"""
