"""Queries over ``agent_messages``, the message log of four chat applications."""

from pyspark.sql import DataFrame, SparkSession

from strataloom.models import offline
from strataloom.operators import chats
from strataloom.plans import conversations, knowledge_graph
from strataloom.runtime import new_scratch_path
from strataloom.sources.datasets import read_table


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "agent_messages")


def _read_graph_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_messages(spark, data_dir).filter("app = 'graph'")


def cut_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each chat at its stop token or message limit and add the stop reason."""
    return chats.cut_conversations(_read_messages(spark, data_dir))


def chat_session_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the transcript of each chat, with its stop reason appended."""
    return conversations.store_transcripts(
        _read_messages(spark, data_dir), new_scratch_path(spark, "transcripts")
    )


def chat_code_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each code block with its execution output, flagging the last passing block per code chat."""
    return conversations.store_solutions(
        _read_messages(spark, data_dir), new_scratch_path(spark, "code")
    )


def label_speakers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format messages for display and derive each chat role from the speaker name."""
    labelled_df = conversations.label_messages(
        _read_messages(spark, data_dir), new_scratch_path(spark, "speakers")
    )
    return labelled_df.select("conv_id", "turn", "chat_role", "line")


def collect_agent_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user input, planner output and graph agent output for each graph chat."""
    return chats.collect_replies(_read_graph_chats(spark, data_dir))


def route_tool_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each graph chat's last reply as a tool call, plain text or invalid, and extract the graph input text."""
    routed_df = knowledge_graph.route_replies(
        _read_graph_chats(spark, data_dir), new_scratch_path(spark, "payloads")
    )
    return routed_df.select("conv_id", "route", "text")


def agent_replies_to_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store a graph per graph chat, and report its status and size."""
    return knowledge_graph.chats_to_graphs(
        _read_graph_chats(spark, data_dir), new_scratch_path(spark, "chat-graphs")
    )


def news_briefings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate an answer and a market analysis for each logged news question using two offline stub models."""
    user_messages = _read_messages(spark, data_dir).filter(
        "app = 'news' AND speaker = 'user_agent'"
    )
    questions = user_messages.selectExpr(
        "conv_id", "turn", "content AS question"
    ).distinct()
    news_model = offline.prefixing("News: ")
    analysis_model = offline.prefixing("Analysis: ")
    briefings = conversations.generate_briefings(
        questions, news_model, analysis_model, new_scratch_path(spark, "briefings")
    )
    return briefings.drop("question")
