"""Match text against a configurable table of phrase rules. Used for both cues and hazards."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from senseweave.functions.columns import ColumnOrName, with_columns_evaluated_once
from senseweave.functions.text import default_empty_array, normalize_texts, spaced_words
from senseweave.schemas import AUDIO, VISION

INLINE_RULES_SETTING = "spark.senseweave.inlineRules"
DEFAULT_INLINE_RULES = 2000

Texts = Mapping[str, Column]


def audio_texts(transcript: ColumnOrName = "transcript") -> dict[str, Column]:
    """Return the normalized transcript that audio rules match against."""
    return {AUDIO.name: F.coalesce(spaced_words(transcript), F.lit(""))}


def seen(
    scene: ColumnOrName = "scene_description", objects: ColumnOrName = "objects"
) -> dict[str, Column]:
    """Return the texts that vision rules match against: the scene and each object separately."""
    return {
        VISION.name: normalize_texts(
            F.concat(F.array(scene), default_empty_array(objects))
        )
    }


class RuleMatcher:
    """Match rules whose ``terms`` all occur in the texts of their ``modality``.

    Terms match whole, consecutive words, ignoring case. Each rule is indexed by its longest word
    and evaluated only on texts containing that word. For up to ``spark.senseweave.inlineRules``
    rules, the index is inlined into the expression to avoid a join and a shuffle. Larger rule
    tables fall back to a join.
    """

    def __init__(self, rules: DataFrame) -> None:
        phrases = F.transform("terms", spaced_words).alias("phrases")
        rule_struct = F.struct(*rules.drop("terms").columns).alias("rule")
        words = "split(concat_ws('', phrases), ' ')"
        longest_word = (
            f"array_max(transform({words}, word -> (length(word), word AS word))).word"
        )
        self._index = (
            rules.select(phrases, rule_struct)
            .filter("size(phrases) > 0 AND forall(phrases, phrase -> phrase != ' ')")
            .selectExpr(
                "rule.modality AS _modality",
                f"{longest_word} AS _word",
                "struct(phrases, rule) AS _entry",
            )
        )
        limit = int(
            rules.sparkSession.conf.get(INLINE_RULES_SETTING, str(DEFAULT_INLINE_RULES))
        )
        index_rows = self._index.withColumn("_entry", F.to_json("_entry")).take(
            limit + 1
        )
        self._inlined = index_rows if len(index_rows) <= limit else None

    def attach(self, rows: DataFrame, key: Sequence[str], texts: Texts) -> DataFrame:
        """Add ``rules``, the array of rules matching each row. ``key`` must be unique per row."""
        if self._inlined is not None:
            return self._looked_up(rows, texts)
        matches = (
            self._joined(rows, texts)
            .groupBy(*key)
            .agg(F.collect_list("rule").alias("rules"))
        )
        joined = rows.join(matches, list(key), "left")
        return joined.withColumn("rules", F.coalesce("rules", F.array()))

    def hits(self, rows: DataFrame, texts: Texts) -> DataFrame:
        """Return one row per input row and matching ``rule``. Stateless, so safe for streaming."""
        if self._inlined is None:
            return self._joined(rows, texts)
        return self._looked_up(rows, texts).selectExpr(
            *rows.columns, "explode(rules) AS rule"
        )

    def explode(
        self, rows: DataFrame, key: Sequence[str], texts: Texts, columns: Sequence[str]
    ) -> DataFrame:
        """Return one row per input row and matching rule, deduplicated on the rule ``columns``."""
        if rows.isStreaming:
            raise ValueError(
                "Match a stream by its hits, or one micro-batch at a time."
            )
        rule_exprs = [f"rule.{name} AS {name}" for name in columns]
        if self._inlined is None:
            hits = self._joined(rows, texts).selectExpr(*rows.columns, *rule_exprs)
            return hits.dropDuplicates([*key, *columns])
        distinct_sql = (
            f"array_distinct(transform(rules, rule -> struct({', '.join(rule_exprs)})))"
        )
        return self._looked_up(rows, texts).selectExpr(
            *rows.columns, f"inline({distinct_sql})"
        )

    def _looked_up(self, rows: DataFrame, texts: Texts) -> DataFrame:
        normalized = with_columns_evaluated_once(
            rows, **{f"_{modality}": text for modality, text in texts.items()}
        )
        matches = F.concat(
            *(self._fired(modality, f"_{modality}") for modality in texts)
        )
        return with_columns_evaluated_once(normalized, rules=matches).selectExpr(
            *rows.columns, "rules"
        )

    def _fired(self, modality: str, text_col: str) -> Column:
        entries_by_word = defaultdict(list)
        for rule_modality, word, entry in self._inlined:
            if rule_modality == modality:
                entries_by_word[word].append(entry)
        # Words are alphanumeric, so they need no escaping. The " " placeholder never matches.
        index_json = ",".join(
            f'"{word}":[{",".join(entries)}]'
            for word, entries in entries_by_word.items()
        )
        words_sql = ",".join(f"'{word}'" for word in entries_by_word or " ")

        index_schema = MapType(
            StringType(), ArrayType(self._index.schema["_entry"].dataType)
        )
        index = F.from_json(F.lit(f"{{{index_json}}}"), index_schema)
        matched_words = F.expr(
            f"array_distinct(filter(split({text_col}, ' '), word -> word IN ({words_sql})))"
        )
        candidates = F.flatten(
            F.transform(matched_words, lambda word: F.try_element_at(index, word))
        )
        return F.filter(
            candidates, lambda entry: _contains_all(text_col, entry["phrases"])
        )["rule"]

    def _joined(self, rows: DataFrame, texts: Texts) -> DataFrame:
        """Join to the rule index, returning one row per input row and matching ``rule``."""
        by_modality = F.map_from_arrays(F.lit(list(texts)), F.array(*texts.values()))
        return (
            rows.select("*", F.explode(by_modality).alias("_modality", "_text"))
            .withColumn("_word", F.explode(F.array_distinct(F.split("_text", " "))))
            .join(self._index, ["_modality", "_word"])
            .filter(_contains_all("_text", F.col("_entry.phrases")))
            .select(*rows.columns, "_entry.rule")
        )


def _contains_all(text_col: str, phrases: Column) -> Column:
    return F.forall(phrases, lambda phrase: F.contains(text_col, phrase))
