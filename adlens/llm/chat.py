"""Chat formatting with a prefix tree over conversations.

Conversations that begin with the same turns share the nodes of those turns, so
each shared turn is emitted once.  Nodes come depth first: a node's ``offset``
is its place in the emitted text, ``position`` the place that its first
character has within any conversation through it, and ``attends`` the emitted
intervals of its ancestors, which it may attend to besides itself.  All are
counted in characters of ``formatted``.

Conversations are numbered in the order of their turns' hashes.  The turns that a
conversation is the first to have are its run: they stand next to each other in the emitted text, so a
node's ancestors fill one interval per run, not one per turn.  Equal conversations are one
path, and are read back once.

A turn is written as ``<|role|>`` (the role URL-encoded), a line feed, its text, ``<|end|>`` and a line
feed.  Control strings inside texts get a backslash after their first character,
and one more each time they are written again, so unescaping is exact.  Only
assistant texts are under the loss mask (``loss_start``, ``loss_chars``).

Turns are ordered by turn number, then role and text; a NULL role or text is
empty.  Repeated rows are turns of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import checkpoint_root

END = "<|end|>\n"
CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
ESCAPED = r"([<\[])(\\*)\\(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def conversation_paths(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns``, each with the ``node`` of the prefix it ends."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def extend(path: Column, t: Column) -> Column:
        digest = F.md5(F.concat_ws("\x00", F.coalesce(F.get(path, F.size(path) - 1), F.lit("")),
                                   F.length(t["role"]).cast("string"), t["role"], t["text"]))
        return F.concat(path, F.array(digest))

    keys = F.transform(F.aggregate("turns", F.array().cast("array<string>"), extend), F.unhex)
    return listed.select("conv_id", F.zip_with("turns", keys, lambda t, k: F.struct(
        k.alias("node"), t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _header(role: Column) -> Column:
    return F.concat(F.lit("<|"), F.url_encode(role), F.lit("|>\n"))


def place_nodes(lengths: DataFrame) -> DataFrame:
    """Where every node stands, from the ``path`` (nodes) and ``sizes`` of each conversation's turns.

    Columns: ``node``, ``parent``, ``depth``, ``run``, ``size``, ``n_conversations``, ``offset`` and ``attends`` (start, end, run).
    """
    paths = lengths.groupBy("path").agg(F.any_value("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"))
    runs = (paths.repartitionByRange("path").sortWithinPartitions("path")
            .withColumn("run", F.monotonically_increasing_id()).checkpoint())
    steps = runs.select("run", "n", "path", F.posexplode("sizes").alias("depth", "size")).select(
        "run", "n", "depth", "size", F.get("path", "depth").alias("node"), F.get("path", F.col("depth") - 1).alias("parent"))
    nodes = steps.groupBy("node").agg(F.min("run").alias("run"), F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"),
                                      F.any_value("size").cast("long").alias("size"), F.sum("n").alias("n_conversations"))
    # Runs in order are the tree depth first; ranges of them are summed apart and then shifted.
    ranged = nodes.repartitionByRange("run", "depth").withColumn("part", F.spark_partition_id()).checkpoint()
    shift = ranged.groupBy("part").agg(F.sum("size").alias("held"))
    shift = shift.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("shift"))
    inside = F.sum("size").over(Window.partitionBy("part").orderBy("run", "depth")) - F.col("size")
    placed = (ranged.withColumn("inside", inside).join(shift, "part")
              .withColumn("offset", F.col("inside") + F.col("shift")).drop("part", "inside", "shift").checkpoint())
    # What each path passes through: one interval per run.
    passed = placed.select("node", F.col("run").alias("through"), "offset", (F.col("offset") + F.col("size")).alias("stop"))
    spans = (steps.select("run", "node").join(passed, "node").groupBy("run", "through").agg(F.min("offset").alias("start"), F.max("stop").alias("end"))
             .groupBy("run").agg(F.sort_array(F.collect_list(F.struct("start", "end", F.col("through").alias("run")))).alias("spans")))
    before = F.transform(F.filter("spans", lambda s: s["start"] < F.col("offset")),
                         lambda s: s.withField("end", F.least(s["end"], F.col("offset"))))
    return placed.join(spans, "run").withColumn("attends", before).drop("spans")


def add_texts(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The nodes with what they emit: ``formatted``, its loss mask and the ``position`` of its first character."""
    header, body = _header(F.col("role")), escape(F.col("text"))
    texts = paths.select(F.inline("turns")).groupBy("node").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text")).select(
        "node", F.concat(header, body, F.lit(END)).alias("formatted"), F.length(header).alias("loss_start"),
        F.when(F.col("role") == "assistant", F.length(body)).otherwise(0).alias("loss_chars"))
    position = F.aggregate("attends", F.lit(0).cast("long"), lambda n, a: n + a["end"] - a["start"])
    return nodes.join(texts, "node").withColumn("position", position)


def turn_lengths(paths: DataFrame) -> DataFrame:
    """``conv_id``, the ``path`` of nodes and the ``sizes`` of the formatted turns: all that places depend on."""
    size = lambda t: F.length(_header(t["role"])) + F.length(escape(t["text"])) + len(END)
    return paths.select("conv_id", "turns.node", F.transform("turns", size).alias("sizes")).withColumnRenamed("node", "path")


def build_tree(paths: DataFrame) -> DataFrame:
    """All nodes of the conversations' prefix tree, with places, intervals and texts."""
    checkpoint_root(paths.sparkSession)
    return add_texts(place_nodes(turn_lengths(paths)), paths)


def read_back(leaves: DataFrame, nodes: DataFrame, tree: DataFrame) -> DataFrame:
    """The turns (role, text, chars, loss) that end in each ``node`` of ``leaves``.

    They are found as a model sees them: whatever stands in the intervals that the last turn attends to, and itself.
    """
    own = F.struct(F.col("offset").alias("start"), (F.col("offset") + F.col("size")).alias("end"), "run")
    seen = leaves.join(nodes, "node").select(F.col("node").alias("leaf"), F.inline(F.concat("attends", F.array(own))))
    head = F.regexp_extract("formatted", r"^<\|(.*?)\|>\n", 1)
    text = F.substring("formatted", F.col("loss_start") + 1, F.length("formatted") - F.col("loss_start") - len(END))
    loss = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_chars"))
    emitted = tree.select("run", "offset", F.struct("offset", F.url_decode(head).alias("role"), unescape(text).alias("text"),
                                                    F.length("formatted").alias("chars"), unescape(loss).alias("loss")).alias("turn"))
    return (seen.join(emitted, "run").filter((F.col("offset") >= F.col("start")) & (F.col("offset") < F.col("end")))
            .groupBy(F.col("leaf").alias("node")).agg(F.sort_array(F.collect_list("turn")).alias("turns")))


def digest(read: DataFrame) -> DataFrame:
    """Lengths and hashes of the turns read back to each ``node``."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    loss = F.array_join(F.transform("turns", lambda t: t["loss"]), "")
    return read.select(
        "node", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["chars"]).alias("formatted_chars"))


def formatted_conversations(rows: DataFrame) -> DataFrame:
    """Format ``rows`` (conv_id, turn, role, text) and describe each conversation as read back from the tree."""
    checkpoint_root(rows.sparkSession)
    paths = conversation_paths(rows)
    lengths = turn_lengths(paths).checkpoint()
    nodes = place_nodes(lengths).checkpoint()
    ends = lengths.select("conv_id", F.element_at("path", -1).alias("node"))
    found = digest(read_back(ends.select("node").distinct(), nodes, add_texts(nodes, paths)))
    return ends.join(found, "node").drop("node")
