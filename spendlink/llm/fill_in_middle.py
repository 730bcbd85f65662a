"""Apply the fill-in-the-middle (FIM) transform, which teaches a left-to-right model to infill (Bavarian et al., 2022).

Each text is split at two unit boundaries and its middle is moved to the end, with a sentinel before each part. Split
points are sampled as unit indices, which a ``SkipList`` maps to text offsets. All random draws come from a hash of the
seed and the document id, so reruns and task retries are deterministic. No shuffle is required.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendlink.functions.expressions import aliased_columns, quoted, text_literal
from spendlink.llm.batches import (
    strings_from_buffer,
    map_texts,
    not_white_space,
    to_utf8_buffer,
)
from spendlink.llm.skip_list import SkipList

# Per unit type, a predicate for whether a unit starts between two bytes. A word includes its trailing whitespace.
UNIT_BOUNDARY_RULES: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "code_point": lambda before, after: after & 0xC0 != 0x80,
    "word": lambda before, after: ~not_white_space(before) & not_white_space(after),
    "line": lambda before, after: before == ord("\n"),
}
# The order of the parts in each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

_OUTPUT_COLUMNS = ("text", "n", "form", "prefix_chars", "middle_chars")
_PARTS_SCHEMA = "n long, prefix_chars long, middle_chars long, prefix string, middle string, suffix string"


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for the FIM transform.

    Attributes:
        unit: the split granularity; a key of ``UNIT_BOUNDARY_RULES``.
        percent: the percentage of documents to transform.
        spm_percent: the percentage of transformed documents that put the suffix before the prefix.
        seed: the random seed. Change it to get different split points and formats, e.g. for each epoch.
        prefix, middle, suffix: the sentinel before each part.
    """

    unit: str = "code_point"
    percent: int = 90
    spm_percent: int = 20
    seed: int = 1
    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        if self.unit not in UNIT_BOUNDARY_RULES or not (
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100
        ):
            raise ValueError(
                f"unit must be one of {', '.join(UNIT_BOUNDARY_RULES)}, and shares from 0 to 100."
            )
        sentinels = self.prefix, self.middle, self.suffix
        # With overlap, a sentinel and its adjacent text could form another sentinel, making the original unrecoverable.
        has_overlap = any(
            b.startswith(a[n:])
            for a, b in product(sentinels, repeat=2)
            for n in range(1, len(a))
        )
        if has_overlap or any(a in b for a, b in permutations(sentinels, 2)):
            raise ValueError(
                "No sentinel may contain another, or end in the way that any begins."
            )

    def sentinel(self, part: str) -> str:
        """Return the SQL literal for the sentinel that precedes ``part``."""
        return text_literal(getattr(self, part))


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return every row of ``docs`` with its transformed ``text``, unit count ``n`` and format ``form``.

    If ``form`` is one of ``FIM_FORMATS``, ``prefix_chars`` and ``middle_chars`` are those parts' lengths in code
    points. If it is ``plain``, the text is unchanged and the lengths are null. This applies to documents that are not
    sampled, are empty, or contain a sentinel. A null text becomes empty, and invalid UTF-8 bytes become replacement
    characters. Rows with the same id get the same random draws, and a null id is hashed as an empty string.

    The draws are the first four 32-bit words of the SHA-256 of ``<seed>:<doc_id>``. The first two, modulo n + 1, are
    the split points. The third and fourth, modulo 100, are compared with ``percent`` and ``spm_percent``.
    """
    passthrough_columns = [
        quoted(column)
        for column in docs.columns
        if column.lower() not in _OUTPUT_COLUMNS
    ]
    digest = f"sha2('{config.seed}:' || coalesce(string(doc_id), ''), 256)"
    first_draw, second_draw, fim_draw, spm_draw = (
        f"bigint(conv(substr(digest, {1 + 8 * n}, 8), 16, 10))" for n in range(4)
    )
    contains_sentinel = " OR ".join(
        f"contains(text, {config.sentinel(part)})" for part in FIM_FORMATS["psm"]
    )
    format_sql = f"""CASE WHEN text IS NULL OR text = '' OR {fim_draw} % 100 >= {config.percent} OR {contains_sentinel}
                    THEN 'plain' WHEN {spm_draw} % 100 < {config.spm_percent} THEN 'spm' ELSE 'psm' END"""
    with_draws = docs.selectExpr(
        f"struct({', '.join(passthrough_columns)}) AS own",
        f"{digest} AS digest",
        "text",
    ).select(
        "own",
        "text",
        *aliased_columns(form=format_sql, first=first_draw, second=second_draw),
    )
    with_parts = map_texts(
        with_draws,
        lambda: partial(cut_parts, unit=config.unit),
        _PARTS_SCHEMA,
        inputs=["first", "second"],
    )

    when_clauses = " ".join(
        f"WHEN '{name}' THEN concat({', '.join(f'{config.sentinel(part)}, {part}' for part in parts)})"
        for name, parts in FIM_FORMATS.items()
    )
    return with_parts.selectExpr(
        "own.*",
        f"CASE form {when_clauses} ELSE concat(prefix, middle, suffix) END AS text",
        "n",
        "form",
        *(
            f"IF(form = 'plain', NULL, {column}) AS {column}"
            for column in ("prefix_chars", "middle_chars")
        ),
    )


def restored_text(
    config: InfillingConfig = InfillingConfig(),
    text_sql: str = "text",
    format_sql: str = "form",
) -> str:
    """Build SQL that recovers the original text from just the transformed text and its format."""

    def build_restore_sql(order: tuple[str, ...]) -> str:
        parts = {}
        for part, next_part in zip(order, [*order[1:], None]):
            head = (
                f"substring_index({text_sql}, {config.sentinel(next_part)}, 1)"
                if next_part
                else text_sql
            )
            parts[part] = f"substring_index({head}, {config.sentinel(part)}, -1)"
        return "concat({prefix}, {middle}, {suffix})".format_map(parts)

    when_clauses = " ".join(
        f"WHEN '{name}' THEN {build_restore_sql(order)}"
        for name, order in FIM_FORMATS.items()
    )
    return f"CASE {format_sql} {when_clauses} ELSE {text_sql} END"


def cut_parts(texts: pa.Array, *draws: pa.Array, unit: str) -> list:
    """Split each text into prefix, middle and suffix, using two random draws per text.

    Returns the unit counts, the prefix and middle lengths in code points, and the three parts. A single skip list
    indexes the units of all texts, so each split index is offset by the number of units in the preceding texts.
    """
    data, text_offsets = to_utf8_buffer(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = UNIT_BOUNDARY_RULES[unit](data[:-1], data[1:])
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    code_points = np.diff(
        np.flatnonzero(is_start[np.append(data & 0xC0 != 0x80, True)])
    )
    unit_offsets = np.searchsorted(starts, text_offsets)
    unit_counts = np.diff(unit_offsets)

    split_indices = unit_offsets[:-1] + np.sort(
        [draw.to_numpy() % (unit_counts + 1) for draw in draws], axis=0
    )
    positions = SkipList.of(code_points, np.diff(starts)).find(
        np.column_stack([unit_offsets[:-1], *split_indices]).ravel()
    )
    parts = strings_from_buffer(data, np.append(positions.bytes, len(data))).cast(
        pa.string()
    )
    prefix_chars, middle_chars = np.diff(positions.code_points.reshape(-1, 3)).T
    return [
        unit_counts,
        prefix_chars,
        middle_chars,
        *(parts.take(np.arange(n, len(parts), 3)) for n in range(3)),
    ]
