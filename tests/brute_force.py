"""Brute-force reference implementations for job results that can't be expressed in SQL."""

import re
from collections.abc import Iterable


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [row]
        for column, target_char in enumerate(target, 1):
            substitution_cost = prev_costs[column - 1] + (source_char != target_char)
            costs.append(min(substitution_cost, prev_costs[column] + 1, costs[-1] + 1))
    return costs[-1]


def nearest_name(
    value: str, names: Iterable[str], max_distance: int
) -> tuple[str | None, int | None]:
    candidates = (
        name
        for name in names
        if abs(len(name.lower()) - len(value.lower())) <= max_distance
    )
    distances = [
        (edit_distance(value.lower(), name.lower()), name) for name in candidates
    ]
    distance, name = min(distances, default=(max_distance + 1, None))
    return (name, distance) if distance <= max_distance else (None, None)


def matches_pattern(pattern: str, text: str) -> bool:
    tokens = re.findall(r"\\.|.", pattern.lower(), re.DOTALL)
    regex = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return (
        "\\" not in tokens and re.fullmatch(regex, text.lower(), re.DOTALL) is not None
    )


def replay_titles(
    titles: dict[int, str], referenced_ids: set[int], change_log: list[dict]
) -> list[tuple]:
    """Apply title changes in order, mutating ``titles``, and return the outcome of each."""
    protected_ids = referenced_ids & set(titles)
    max_id = max(titles, default=0)
    outcomes = []

    def is_valid_unique_name(name, exclude_id=None):
        other_names = [title for key, title in titles.items() if key != exclude_id]
        return (
            name is not None
            and len(name.rstrip(" ")) <= 100
            and name not in other_names
        )

    for change_id, change in sorted(
        {change["change_id"]: change for change in change_log}.items()
    ):
        action = change["action"]
        title_id = next(
            (key for key, name in titles.items() if name == change["title_nm"]), None
        )
        if action == "ADD_TITLE":
            applied = is_valid_unique_name(change["title_nm"])
            title_id = None
            if applied:
                title_id = max_id = max_id + 1
                titles[title_id] = change["title_nm"]
        elif action == "RENAME_TITLE":
            applied = title_id is not None and is_valid_unique_name(
                change["new_title_nm"], title_id
            )
            if applied:
                titles[title_id] = change["new_title_nm"]
        elif action == "DROP_TITLE":
            applied = title_id is not None and title_id not in protected_ids
            if applied:
                del titles[title_id]
        else:
            continue
        failure_status = (
            "no_match" if title_id is None and action != "ADD_TITLE" else "refused"
        )
        outcomes.append(
            (change_id, action, "applied" if applied else failure_status, title_id)
        )
    return outcomes
