"""Chat formatting by perspective rotation.

A dialogue between several speakers gives one training text for each of them: in
it that speaker is the assistant, whose words are learned, and the others are
users with their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepipe.sources.tables import read_table

SYSTEM = "system"
PART_TURNS = 256  # turn numbers in one text; longer dialogues give several, so that none needs one task for itself


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render dialogues given as (conv_id, turn, speaker, text); other columns are ignored.

    Returns one row for each dialogue, part of ``part_turns`` turn numbers and speaker
    of the dialogue, also one who is silent in that part: the text, and the spans (start
    from 0, length, in characters) that the loss covers, which are the speaker's words
    with their end marks.  The parts of a speaker together are the whole dialogue.  System
    turns are shown to all and are nobody's perspective; each part starts with those of
    the parts before it, as they still hold.  ``n_turns`` counts them too.  A repeated
    row counts once; turns with the same number follow in the order of speaker and
    text.  A null text is an empty turn and a null speaker an unnamed user without a
    perspective.  Turns without dialogue or number have no place and are left out.
    Turn marks inside a text or a name lose their bars, and white space in a name becomes a
    space, so that no speaker can forge a turn.
    """
    def plain(text: Column) -> Column:
        return F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")

    told = turns.where("conv_id is not null and turn is not null").select(
        "conv_id", F.floor(F.col("turn") / part_turns).cast("long").alias("part"),
        F.struct("turn", plain(F.regexp_replace("speaker", r"\s+", " ")).alias("speaker"),
                 plain(F.coalesce("text", F.lit(""))).alias("text")).alias("said"))
    parts = told.groupBy("conv_id", "part").agg(F.sort_array(F.collect_set("said")).alias("said"))
    # what all parts of a dialogue need goes to each of them, so that no task gathers a whole dialogue
    speaker = F.col("said.speaker")
    shared = (told.groupBy("conv_id").agg(
        F.collect_set("part").alias("parts"),
        F.collect_set(F.when(speaker != SYSTEM, speaker)).alias("speakers"),
        F.sort_array(F.collect_set(F.when(speaker == SYSTEM, F.col("said")))).alias("rules"))
        .withColumn("part", F.explode("parts")).drop("parts"))
    views = (parts.join(shared, ["conv_id", "part"])
             .withColumn("said", F.expr(f"concat(filter(rules, s -> floor(s.turn / {part_turns}) < part), said)"))
             .withColumn("perspective", F.explode("speakers")))
    pieces = views.withColumn("pieces", F.expr(f"""
        transform(said, s -> named_struct(
            'head', concat('<|im_start|>', case when s.speaker = perspective then 'assistant'
                                                when s.speaker = '{SYSTEM}' then '{SYSTEM}'
                                                when s.speaker is null then 'user'
                                                else concat('user name=', s.speaker) end, '\\n'),
            'body', concat(s.text, '<|im_end|>'),
            'learned', coalesce(s.speaker = perspective, false)))"""))
    spans = F.expr("""
        aggregate(pieces, named_struct('at', 0, 'spans', cast(array() as array<struct<start: int, length: int>>)),
                  (a, p) -> named_struct('at', a.at + length(p.head) + length(p.body) + 1,
                      'spans', if(p.learned, array_append(a.spans, named_struct(
                          'start', a.at + length(p.head), 'length', length(p.body))), a.spans)),
                  a -> a.spans)""")
    return pieces.select(
        "conv_id", "part", "perspective", F.size("said").alias("n_turns"),
        F.expr("array_join(transform(pieces, p -> concat(p.head, p.body, '\\n')), '')").alias("text"),
        spans.alias("learned"))


def format_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the side of each role that speaks in it."""
    return rotate_perspectives(
        read_table(spark, tables_dir, "conversations").withColumnRenamed("role", "speaker"))
