"""Turn chats with typed content parts into training texts with a loss mask.

Every message holds ordered parts: text, image, audio or document. Text is kept
with control strings escaped; any other part becomes a numbered placeholder, its
reference is recorded as an attachment, and the tokens it will expand to are
counted. Everything is Spark column expressions.

A turn reads ``<|turn|>role<|text|>...<|end|>``. In texts, roles and references every control
string (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``) gets a backslash after
its first character, and one that already has backslashes gets one more, so
control strings never come from a user and the text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
PART = "struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"
LEARNED_ROLE = "assistant"

#: Tokens that stand for a part once it is embedded: a square patch of an image,
#: a second of audio and a page of a document.
PATCH, AUDIO_RATE, PAGE_TOKENS = 28, 25, 576


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(<|\[)(\\*)(\||/?s>|/?INST\])", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(<|\[)\\(\\*)(\||/?s>|/?INST\])", "$1$2$3")


def text_part(text: Column) -> Column:
    """The content of a message that is one plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast(f"array<struct<kind:string,text:string>>")


def _field(part: Column, name: str, known: set[str], kind: str) -> Column:
    return part[name] if name in known else F.lit(None).cast(kind)


def expanded_tokens(part: Column, known: set[str]) -> Column:
    """Tokens a part other than text takes up; unknown sizes count as one unit."""
    width, height, pages = (F.greatest(F.coalesce(_field(part, n, known, "int"), F.lit(1)), F.lit(1)) for n in ("width", "height", "pages"))
    seconds = F.greatest(F.coalesce(_field(part, "seconds", known, "double"), F.lit(0.0)), F.lit(0.0))
    return (F.when(part["kind"] == "image", F.ceil(width / PATCH) * F.ceil(height / PATCH))
            .when(part["kind"] == "audio", F.greatest(F.ceil(seconds * AUDIO_RATE), F.lit(1)))
            .when(part["kind"] == "document", pages * PAGE_TOKENS)
            .otherwise(1).cast("long"))


def format_chats(messages: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per chat: ``chat``, ``turns``, ``attachments``, ``expanded_tokens``.

    ``parts`` is an array of structs with a ``kind`` and whichever of the fields
    of ``PART`` the data has. ``turns`` holds, in order, each turn's ``text`` in the template and
    the code points ``loss_from`` and ``loss_length`` of what the model learns
    to say (null for other roles); the training text is the turns joined.
    ``attachments`` lists (turn, part, kind, ref, tokens) in the order of the placeholders.

    Null roles, texts and part lists are empty. Turns with the same number are
    ordered by role, then content; repeated rows stay. Rows without a chat id
    form one chat. No rows give no chats.
    """
    known = set(messages.schema[parts].dataType.elementType.names)

    def visit(part: Column, i: Column) -> Column:
        held = _field(part, "ref", known, "string")
        return (F.when(part["kind"] == "text", escape(F.coalesce(part["text"], F.lit(""))))
                .otherwise(F.concat(F.lit("<|"), F.coalesce(part["kind"], F.lit("part")), F.lit(":"), i.cast("string"), F.lit("|>")))
                if held is not None else part["text"])

    held = F.coalesce(F.col(parts), F.array().cast(messages.schema[parts].dataType))
    attached = F.filter(F.transform(held, lambda p, i: F.struct(
        i.alias("part"), p["kind"].alias("kind"), _field(p, "ref", known, "string").alias("ref"), expanded_tokens(p, known).alias("tokens"))),
        lambda a: ~a["kind"].eqNullSafe("text"))
    rows = messages.select(
        F.col(chat), F.col(turn).alias("_turn"), F.coalesce(F.col(role), F.lit("")).alias("_role"),
        F.array_join(F.transform(held, visit), "").alias("_body"), attached.alias("_attached"))
    head = F.concat(F.lit(TURN), escape(F.col("_role")), F.lit(TEXT))
    learned = F.col("_role") == LEARNED_ROLE
    rows = rows.select(chat, F.struct(
        F.col("_turn").alias("turn"), F.col("_role").alias("role"), F.concat(head, "_body", F.lit(END)).alias("text"),
        F.when(learned, F.length(head)).alias("loss_from"), F.when(learned, F.length("_body")).alias("loss_length"),
        F.col("_attached").alias("attached")).alias("t"))
    chats = rows.groupBy(chat).agg(F.array_sort(F.collect_list("t")).alias("t"))
    attachments = F.flatten(F.transform("t", lambda t: F.transform(t["attached"], lambda a: F.struct(
        t["turn"].alias("turn"), a["part"].alias("part"), a["kind"].alias("kind"), a["ref"].alias("ref"), a["tokens"].alias("tokens")))))
    return (chats.select(chat, F.transform("t", lambda t: F.struct(
        t["text"].alias("text"), t["loss_from"].alias("loss_from"), t["loss_length"].alias("loss_length"))).alias("turns"),
        attachments.alias("attachments"))
        .withColumn("expanded_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])))


def training_text(turns: str = "turns") -> Column:
    return F.array_join(F.transform(turns, lambda t: t["text"]), "")


def learned_text(turns: str = "turns") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(turns, lambda t: F.when(
        t["loss_from"].isNotNull(), unescape(F.substring(t["text"], t["loss_from"] + 1, t["loss_length"]))).otherwise("")), "")


def read_turns(text: Column) -> Column:
    """Roles and texts of a training text, read back from its marks."""
    turns = F.split(text, r"<\|turn\|>")
    return F.transform(F.slice(turns, 2, F.size(turns)), lambda t: F.struct(
        unescape(F.substring_index(t, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations and report what the training texts hold.

    Per conversation: its turns, a digest of roles and texts read back from the
    formatted text, and the length and digest of what is under the loss mask.
    """
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    chats = format_chats(messages).withColumn("_text", training_text()).withColumn("_learned", learned_text()) \
        .withColumn("_read", read_turns(F.col("_text")))
    told = F.array_join(F.transform("_read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("_read").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"), F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("_text").cast("long").alias("formatted_chars"), F.size("attachments").cast("long").alias("n_attachments"), "expanded_tokens")
