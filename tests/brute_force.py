"""Row-by-row reference implementations of the operators in plain Python, used as test oracles."""

import re
from collections import defaultdict

from tests.support import get_fields, read_table_rows


def sort_by_arrival(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: (row["recvd"], row["msg_id"]))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"\S+", text or "", re.ASCII)


def parse_messages(
    data_dir: str, ruleset: str = "main", messages: list[dict] | None = None
) -> list[dict]:
    """Apply the ruleset to the given or stored messages, setting ``rule_id``, ``tags`` and ``fields`` on each."""
    library = {}
    lines = read_table_rows(data_dir, "pattern_lines")
    for line in sorted(
        lines, key=lambda line: (line["origin"] == "custom", line["line_id"])
    ):
        name, expression, *_ = [
            *re.split("[ \t]+", line["line_text"].lstrip(" \t"), maxsplit=1),
            "",
        ]
        if expression and not name.startswith("#"):
            library[name] = expression
    rules = sorted(
        (
            rule
            for rule in read_table_rows(data_dir, "match_rules")
            if rule["ruleset"] == ruleset
        ),
        key=lambda r: r["rule_id"],
    )
    compiled_rules = [
        (rule, *compiled)
        for rule in rules
        if (compiled := compile_pattern(rule["pattern_text"], library))
    ]

    parsed = []
    for message in messages or read_table_rows(data_dir, "log_messages"):
        rule_id, tags, fields = None, set(message["tags"] or ()), get_fields(message)
        for rule, regex, field_names in compiled_rules:
            if match := regex.search(message["message"] or ""):
                rule_id = rule["rule_id"]
                tags = tags | set(rule["tags"] or ())
                fields |= {
                    name: match[f"g{i}"]
                    for i, name in enumerate(field_names)
                    if match[f"g{i}"] is not None
                }
                break
        field_entries = [
            {"name": name, "value": value}
            for name, value in sorted(fields.items())
            if name and value
        ]
        parsed.append(
            {
                **message,
                "rule_id": rule_id,
                "tags": sorted(tags - {None}),
                "fields": field_entries,
            }
        )
    return parsed


def get_unmatched_messages(data_dir: str) -> list[dict]:
    return [
        message for message in parse_messages(data_dir) if message["rule_id"] is None
    ]


def compile_pattern(
    pattern: str, library: dict[str, str]
) -> tuple[re.Pattern, list[str]] | None:
    """Expand references leftmost first and compile the result; exceeding the expansion limit is treated as a cycle."""
    field_names = []
    while match := re.search(r"%\{(\w+)(:[^}]*)?\}", pattern):
        if match[1] not in library or len(field_names) > 500:
            return None
        pattern = f"{pattern[: match.start()]}(?P<g{len(field_names)}>{library[match[1]]}){pattern[match.end() :]}"
        field_names.append(match[2][1:] if match[2] else match[1])
    try:
        return re.compile(pattern, re.ASCII), field_names
    except re.error:
        return None


def resolve_job_owners(messages: list[dict]) -> list[dict]:
    owner_by_job, results = {}, []
    for message in sort_by_arrival(messages):
        fields = get_fields(message)
        if job := fields.get("job"):
            if "user" in fields:
                owner_by_job[job] = (fields["user"], 0)
            elif "parent" in fields:
                inherited = owner_by_job.get(fields["parent"])
                owner_by_job[job] = inherited and (inherited[0], inherited[1] + 1)
            owner, hops = owner_by_job.get(job) or ("", None)
            results.append(
                {"msg_id": message["msg_id"], "job": job, "owner": owner, "hops": hops}
            )
    return results


def mine_templates(messages: list[dict]) -> list[dict]:
    shape_by_msg_id = {
        message["msg_id"]: tuple(
            "<*>" if re.search("[0-9]", token) else token
            for token in tokenize(message["message"])
        )
        for message in messages
    }
    variants = defaultdict(set)
    for shape in set(shape_by_msg_id.values()):
        for i, token in enumerate(shape):
            variants[shape[:i], shape[i + 1 :]].add(token)

    def build_template(shape: tuple[str, ...]) -> str:
        wildcard_mask = [
            len(shape) >= 4 and len(variants[shape[:i], shape[i + 1 :]]) >= 10
            for i in range(len(shape))
        ]
        return " ".join(
            "<*>" if is_wildcard else token
            for token, is_wildcard in zip(shape, wildcard_mask)
        )

    template_by_shape = {
        shape: build_template(shape) for shape in set(shape_by_msg_id.values())
    }
    return [
        {"msg_id": msg_id, "template": template_by_shape[shape]}
        for msg_id, shape in shape_by_msg_id.items()
        if shape
    ]
