"""Delete runs of lines that occurred earlier in the corpus, found by winnowing (Schleimer et al., 2003).

A run is long enough to delete if it has ``min_lines`` lines or ``min_words`` words. Only built-in functions are used.

1. Every line is hashed. A window is a long enough run of at most ``min_lines`` lines, and its smallest hash is a
   fingerprint. Equal runs hold equal windows, so they are certain to share fingerprints.
2. Each occurrence of a fingerprint is joined to the earliest one, never to all the others.
3. The match is extended backward and forward while the lines agree. A longer run has a fingerprint in each of its
   windows, so extending by less than a window each way lets the matches meet.
4. The earliest occurrence may stand among other lines than the later ones do. Windows that the match did not reach
   are therefore joined to their own earliest occurrence, which makes the result exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendlink.functions.expressions import aliased_columns
from spendlink.llm.documents import DOCUMENT_KEY, join_results, bind_variable
from spendlink.operators.joins import lookup_join
from spendlink.sources.checkpoints import checkpoint

# A line takes the blank lines after it along, so that these neither count toward a run nor break one.
_LINES_SQL = r"split(text, '\\n(?=[\\s&&[^\\n]]*+\\S)')"
_TRIMMED_LINE_SQL = r"btrim(line, ' \t\n\u000B\u000C\r')"


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 50,
    count_as: str = "removed_lines",
) -> DataFrame:
    """Every row of ``docs``, with later repeats cut from its ``text`` and their number of lines in ``count_as``.

    A line goes if it lies in a long enough run that also starts at an earlier place: in a document with a smaller
    id, or further up in the same one. Null ids come first, and equal ids are ordered by a hash of the text. Lines
    are compared without outer white space. A null text stays null, and a text that loses every line becomes empty.
    """
    gathered = (
        find_repeated_lines(docs, min_lines, min_words)
        .groupBy("document")
        .agg(*aliased_columns(lines="collect_set(line)"))
    )
    marked, found = join_results(docs, DOCUMENT_KEY, gathered, ["lines"])
    kept = f"transform(array_except(sequence(0, size(parts) - 1), {found}.lines), n -> parts[n])"
    shortened = bind_variable("parts", _LINES_SQL, rf"array_join({kept}, '\n')")
    return marked.withColumns(
        {
            "text": expr(f"IF({found} IS NULL, text, {shortened})"),
            count_as: expr(f"IF({found} IS NULL, 0, size({found}.lines))"),
        }
    ).drop(found)


def find_repeated_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """The ``document`` and ``line`` number of every line to delete, some of them more than once."""
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be at least 1.")
    matches = checkpoint(
        _extend_matches(
            checkpoint(fingerprints(docs, min_lines, min_words)), min_lines - 1
        )
    )
    reached = "w.back <= back AND w.ahead <= ahead"
    runs = matches.filter(f"exists(windows, w -> {reached})").select(
        "place", "back", "ahead"
    )

    unreached = matches.selectExpr(
        "place", "context", f"inline(filter(windows, w -> NOT ({reached})))"
    ).selectExpr(
        f"xxhash64(slice(context, {min_lines} - back, back + 1 + ahead)) AS content",
        "place",
        "back",
        "ahead",
    )
    earliest = (
        unreached.groupBy("content")
        .agg(*aliased_columns(earliest="min(place)", n="count(*)"))
        .filter("n > 1")
    )
    later = lookup_join(
        unreached, earliest.drop("n"), ["content"], "inner", rescan=True
    ).filter("place > earliest")
    return runs.union(later.select(*runs.columns)).selectExpr(
        "place.document",
        "explode(sequence(place.line - back, place.line + ahead)) AS line",
    )


def fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """The lines that are the leftmost minimum of some window.

    Each has its hash as ``fingerprint``, its ``place``, the hashes around it as ``context``, and the ``windows`` that
    chose it, given by how many lines they reach ``back`` and ``ahead``.
    """
    reach = min_lines - 1
    words = rf"IF(core = '', 0, size(split(core, '\\s+', {min_words})))"
    summary = bind_variable(
        "core",
        _TRIMMED_LINE_SQL,
        f"named_struct('hash', xxhash64(core), 'words', {words})",
    )
    context = ", ".join(
        f"get(lines, n + {shift})" for shift in range(-reach, reach + 1)
    )
    summaries = f"transform({_LINES_SQL}, line -> {summary})"
    contexts = bind_variable(
        "lines", summaries, f"transform(lines, (own, n) -> array({context}))"
    )
    lines = docs.selectExpr(f"{DOCUMENT_KEY} AS document", "text").selectExpr(
        "document", f"posexplode({contexts}) AS (line, around)"
    )

    def window(back: int, ahead: int) -> str:
        """SQL for this window around the line, or null if it is too short or chooses another line."""
        members = range(reach - back, reach + ahead + 1)
        tests = [
            f"around[{reach}].hash {'<' if n < reach else '<='} around[{n}].hash"
            for n in members
        ]
        if len(members) < min_lines:
            tests.append(
                f"{' + '.join(f'around[{n}].words' for n in members)} >= {min_words}"
            )
        return f"IF({' AND '.join(tests)}, named_struct('back', {back}, 'ahead', {ahead}), NULL)"

    windows = ", ".join(
        window(back, ahead)
        for back in range(min_lines)
        for ahead in range(min_lines - back)
    )
    return lines.selectExpr(
        f"around[{reach}].hash AS fingerprint",
        "struct(document, line) AS place",
        "around.hash AS context",
        f"array_compact(array({windows})) AS windows",
    ).filter("size(windows) > 0")


def _extend_matches(chosen: DataFrame, reach: int) -> DataFrame:
    """Each later occurrence of a fingerprint, with how many lines ``back`` and ``ahead`` it equals the earliest."""
    earliest = chosen.groupBy("fingerprint").agg(
        *aliased_columns(earliest="min(struct(place, context))", n="count(*)")
    )
    paired = lookup_join(
        chosen,
        earliest.filter("n > 1").drop("n"),
        ["fingerprint"],
        "inner",
        rescan=True,
    )

    def extent(direction: int) -> str:
        agreeing = str(reach)
        for distance in range(reach, 0, -1):
            n = reach + direction * distance
            agreeing = (
                f"IF(context[{n}] = earliest.context[{n}], {agreeing}, {distance - 1})"
            )
        return agreeing

    later = paired.filter("place > earliest.place")
    return later.select(
        "place",
        "context",
        "windows",
        *aliased_columns(back=extent(-1), ahead=extent(1)),
    )
