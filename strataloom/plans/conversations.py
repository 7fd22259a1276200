"""Batch jobs for processing agent chat logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, coalesce, col, count, when

from strataloom.functions.text import is_blank, words
from strataloom.models.calls import ModelStep
from strataloom.models.services import Model
from strataloom.operators import chats
from strataloom.runtime import materialize
from strataloom.sources.tables import write_table

NEWS_INSTRUCTION = (
    "Answer the question with the relevant recent news, briefly and factually."
)
ANALYSIS_INSTRUCTION = (
    "Explain in at most {max_words} words what this news means for the markets."
)

ANALYSIS_WORDS = 400


def store_transcripts(messages: DataFrame, output_folder: str) -> DataFrame:
    """Write and return the transcripts, partitioned by application."""
    return write_table(chats.transcripts(messages), output_folder, partition_by=["app"])


def label_messages(messages: DataFrame, output_folder: str) -> DataFrame:
    """Return messages whose speaker maps to a role, and write counts for unmapped speakers to ``unknown_speakers``."""
    labelled = chats.label_speakers(messages)
    unknown = (
        labelled.filter("chat_role IS NULL")
        .groupBy("app", "speaker")
        .agg(count("*").alias("messages"))
    )
    write_table(unknown, f"{output_folder}/unknown_speakers")
    return labelled.dropna(subset="chat_role")


def store_solutions(messages: DataFrame, output_folder: str) -> DataFrame:
    """Return every code block of the code chats with its outcome, and write each chat's final one to ``solutions``."""
    runs = materialize(
        chats.code_runs(
            chats.cut_conversations(messages, {"code": chats.STOP_RULES["code"]})
        )
    )
    write_table(
        runs.filter("is_solution").drop("outcome", "is_solution"),
        f"{output_folder}/solutions",
    )
    return runs


def generate_briefings(
    questions: DataFrame,
    news_model: Model,
    analysis_model: Model,
    output_folder: str,
    max_words: int = ANALYSIS_WORDS,
) -> DataFrame:
    """Write and return ``briefings``: the news model's answer to each ``question`` and an analysis of that answer.

    An analysis longer than ``max_words`` is truncated and flagged in ``truncated``. A blank question or a failed call
    sets ``error`` for that row only. Rerunning with the same folder skips completed calls.
    """
    answer_step = ModelStep(NEWS_INSTRUCTION, news_model, f"{output_folder}/answers")
    analysis_step = ModelStep(
        ANALYSIS_INSTRUCTION.format(max_words=max_words),
        analysis_model,
        f"{output_folder}/analyses",
    )
    answered = answer_step.apply(questions, "question", "answer", "answer_error")
    analysed = analysis_step.apply(answered, "answer", "analysis", "analysis_error")
    error = coalesce(
        when(is_blank(col("question")), "empty_question"),
        "answer_error",
        "analysis_error",
    )
    briefings = analysed.withColumn("words", words(col("analysis"))).select(
        *questions.columns,
        "answer",
        array_join(F.slice("words", 1, max_words), " ").alias("analysis"),
        (array_size("words") > max_words).eqNullSafe(True).alias("truncated"),
        error.alias("error"),
    )
    return write_table(briefings, f"{output_folder}/briefings")
