"""The migration model: every normalised target table as a lazy DataFrame.

``Migration`` wires the three source paths together in the default load
order (sheets, then XML, then documents, then pictures).  Each property is
a plan, built once per object and evaluated only when a job runs it.
"""

from __future__ import annotations

import hashlib
import pathlib
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from umzug.functions.text import email_key, strip_or_null
from umzug.operators.ids import assign_dense_ids
from umzug.operators.merge import first_row_per_key
from umzug.plans.documents import (LIKE_COLUMNS, MESSAGE_COLUMNS, document_friend_lists, document_likes,
                                   document_messages, first_likes, first_messages, like_rules, message_rules,
                                   resolve_endpoints, skipped_edges)
from umzug.plans.sheet import (USER_ATTRIBUTES, assess_sheet_rows,
                               hobby_entries, sheet_interest_pairs)
from umzug.plans.xml_hobbies import xml_hobby_slots, xml_people
from umzug.sources.documents import scan_user_documents
from umzug.sources.sheets import scan_profile_sheets
from umzug.session import checkpoint_dir
from umzug.sources.tables import SOURCE_TABLES, Sources
from umzug.sources.versions import file_system
from umzug.sources.xml_users import scan_xml_users

USER_COLUMNS = ["email", *USER_ATTRIBUTES]

def stored(fn):
    """A model table that is written on first use, and read from then on, where the model has a store."""
    name = fn.__name__

    def getter(self):
        if name not in self._tables:
            self._tables[name] = self._written(name, fn) if self.store else fn(self)
        return self._tables[name]

    getter.__doc__ = fn.__doc__
    return property(getter)


def _code_fingerprint() -> str:
    digest = hashlib.sha1()
    root = pathlib.Path(__file__).resolve().parent.parent
    for path in sorted(root.rglob("*.py")):
        digest.update(path.read_bytes())
    return digest.hexdigest()


_CODE = _code_fingerprint()

# One lock per written table: jobs of one application that ask for the same
# table at once wait for a single build instead of racing.
_BUILD_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _build_lock(path: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _BUILD_LOCKS.setdefault(path, threading.Lock())

# Source ranks in the default load order; later sources win name conflicts.
SHEET_RANK, XML_RANK = 0, 1


def _order(rank: int, file_col: str, pos_col: str) -> F.Column:
    return F.struct(F.lit(rank).alias("rank"), F.col(file_col).alias("file"),
                    F.col(pos_col).cast("bigint").alias("pos"))


def merge_people(sheet_people: DataFrame, xml_names: DataFrame | None) -> DataFrame:
    """One row per e-mail key, per column the last non-NULL value in load order.

    ``sheet_people`` holds cleansed sheet rows, ``xml_names`` XML names;
    XML rows only carry names, so other columns come from sheets alone.
    ``first_ord`` records where the key first appeared.
    """
    rows = sheet_people.select(_order(SHEET_RANK, "src_file", "row_num").alias("ord"), *USER_COLUMNS)
    if xml_names is not None:
        rows = rows.unionByName(
            xml_names.select(_order(XML_RANK, "src_file", "elem_pos").alias("ord"), "email",
                             "last_name", "first_name"),
            allowMissingColumns=True)
    merged = rows.groupBy("email").agg(
        F.min("ord").alias("first_ord"),
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("ord"))).alias(c) for c in USER_ATTRIBUTES])
    return merged


# The written tables, grouped so that each depends only on earlier groups.
STORED_LEVELS = [
    ["assessed_sheet", "xml_users", "doc_likes", "doc_messages", "doc_friends"],
    ["interest_pairs", "hobby_preferences", "user_hobbies", "users_with_ids", "hobbies"],
    ["genders", "likes", "messages", "friendships", "pictures", "skipped_edges"],
    ["user_interests"],
]


class Migration:
    """Target tables of one migration run over one delivery folder."""

    def __init__(self, sources: Sources, run_ts: str | None = None, store: str | None = None):
        self.sources = sources
        self.spark: SparkSession = sources.spark
        self.run_ts = run_ts
        self.store = store
        self._tables: dict[str, DataFrame] = {}
        self._made: list[str] = []

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "Migration":
        return cls(Sources(spark, folder), **kwargs)

    # ---- written tables ---------------------------------------------------
    def source_fingerprint(self) -> str:
        """Hash of the source files (paths, sizes, times), the run time and the code."""
        digest = hashlib.sha1(f"{self.sources.folder}|{self.run_ts}|{_CODE}".encode())
        for name in SOURCE_TABLES:
            p, fs = file_system(self.spark, f"{self.sources.folder.rstrip('/')}/{name}.parquet")
            if not fs.exists(p):
                continue
            files = fs.listFiles(p, True)
            listing = []
            while files.hasNext():
                st = files.next()
                listing.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
            digest.update("\n".join(sorted(listing)).encode())
        return digest.hexdigest()[:20]

    def _written(self, name: str, compute) -> DataFrame:
        """The table as written in the store; computed and written first if it isn't there yet."""
        path, fs = file_system(self.spark, f"{self.store}/{name}")
        if not fs.exists(path):
            with _build_lock(path.toString()):
                if not fs.exists(path):
                    # Written aside and renamed, so that a build that stops half way leaves no table.
                    part, _ = file_system(self.spark, f"{self.store}/unfinished/{name}-{uuid.uuid4().hex}")
                    compute(self).write.option("compression", "zstd").parquet(part.toString())
                    if not fs.rename(part, path):
                        raise RuntimeError(f"{part} could not be renamed to {path}")
                    self._made.append(path.toString())
        return self.spark.read.parquet(path.toString())

    def _is_written(self, name: str) -> bool:
        path, fs = file_system(self.spark, f"{self.store}/{name}")
        return name in self._tables or fs.exists(path)

    def write_all(self) -> "Migration":
        """Write every table of the store now, those that don't need each other at the same time."""
        for level in STORED_LEVELS:
            with ThreadPoolExecutor(max_workers=len(level)) as pool:
                list(pool.map(lambda name: getattr(self, name), level))
        return self

    def remove_written(self) -> None:
        """Remove the tables that this object has written to its store."""
        for name in self._made:
            path, fs = file_system(self.spark, name)
            fs.delete(path, True)
        self._made, self._tables = [], {}

    def materialized(self, base: str | None = None) -> "Migration":
        """This migration with a store under ``base``: tables are written once per delivery, when first needed.

        ``base`` defaults to the shared checkpoint folder.  The folder name is
        the fingerprint of the sources, so a changed delivery is built anew.
        """
        base = base or f"{checkpoint_dir(self.spark)}/umzug-tables"
        return Migration(self.sources, run_ts=self.run_ts, store=f"{base.rstrip('/')}/{self.source_fingerprint()}")

    def load_time(self) -> Column:
        """The given run time, or else the time of the load."""
        return F.to_timestamp(F.lit(self.run_ts)) if self.run_ts else F.current_timestamp()

    # ---- sheet path -------------------------------------------------------
    @cached_property
    def sheet(self) -> DataFrame:
        return scan_profile_sheets(self.sources.profile_sheet)

    @stored
    def assessed_sheet(self) -> DataFrame:
        return assess_sheet_rows(self.sheet)

    @cached_property
    def accepted_sheet(self) -> DataFrame:
        """Assessed rows that pass the gate (read from the written assessment when present)."""
        return self.assessed_sheet.where(F.size("rules") == 0).drop("rules")

    @cached_property
    def accepted_scores(self) -> DataFrame:
        """Rated hobbies of accepted rows with the row's e-mail key."""
        return hobby_entries(self.accepted_sheet, keep=("email",))

    @stored
    def interest_pairs(self) -> DataFrame:
        return sheet_interest_pairs(self.accepted_sheet)

    # ---- XML path ---------------------------------------------------------
    @stored
    def xml_users(self) -> DataFrame:
        return scan_xml_users(self.sources.hobby_xml)

    @cached_property
    def xml_slots(self) -> DataFrame:
        return xml_hobby_slots(self.xml_users)

    @cached_property
    def xml_people(self) -> DataFrame:
        return xml_people(self.xml_users)

    # ---- dictionaries -----------------------------------------------------
    @stored
    def genders(self) -> DataFrame:
        """(id, label) over own genders and interest labels of accepted rows."""
        labels = (self.accepted_sheet.select(F.col("gender").alias("label"))
                  .unionByName(self.interest_pairs.select(F.col("gender").alias("label")))
                  .where(F.col("label").isNotNull()).distinct())
        return assign_dense_ids(labels, ["label"]).select("id", "label")

    @stored
    def hobbies(self) -> DataFrame:
        """(id, name) over rated hobbies of accepted rows and own XML hobbies."""
        names = (self.accepted_scores.select(F.col("hobby").alias("name"))
                 .unionByName(self.xml_slots.where(F.col("email").isNotNull()).select(F.col("hobby").alias("name")))
                 .distinct())
        return assign_dense_ids(names, ["name"]).select("id", "name")

    # ---- users ------------------------------------------------------------
    @cached_property
    def sheet_users(self) -> DataFrame:
        """Users as the sheets alone leave them."""
        return merge_people(self.accepted_sheet, None).select(*USER_COLUMNS)

    @cached_property
    def merged_people(self) -> DataFrame:
        return merge_people(self.accepted_sheet, self.xml_people)

    @property
    def users(self) -> DataFrame:
        """One row per e-mail key over sheets and XML (no ids)."""
        if self.store:
            return self.users_with_ids.select(*USER_COLUMNS)
        return self.merged_people.select(*USER_COLUMNS)

    @stored
    def known_emails(self) -> DataFrame:
        """E-mail keys of accepted sheet rows and XML elements, one row each."""
        return self.accepted_sheet.select("email").unionByName(self.xml_people.select("email")).distinct()

    @property
    def user_keys(self) -> DataFrame:
        """E-mail keys of all users; where users aren't written yet, their attributes are not merged for it."""
        if not self.store or self._is_written("users_with_ids"):
            return self.users.select("email")
        return self.known_emails

    @stored
    def users_with_ids(self) -> DataFrame:
        """Users with dense ids in order of first appearance and load times."""
        # Only e-mails are sorted for it; the ids then join the merged attributes.
        ids = assign_dense_ids(self.merged_people.select("first_ord", "email"), ["first_ord"]).select("id", "email")
        with_ids = self.merged_people.join(ids, "email")
        run_ts = self.load_time()
        return with_ids.select("id", *USER_COLUMNS, run_ts.alias("updated_at"), run_ts.alias("created_at"))

    # ---- bridges ----------------------------------------------------------
    @stored
    def user_interests(self) -> DataFrame:
        users = self.users_with_ids.select(F.col("id").alias("user_id"), "email")
        genders = self.genders.select(F.col("id").alias("gender_id"), F.col("label").alias("gender"))
        return (self.interest_pairs.join(users, "email").join(genders, "gender")
                .select("user_id", "gender_id", "email", "gender"))

    @stored
    def hobby_preferences(self) -> DataFrame:
        """First score per (user, hobby) in sheet order; later rows never change it."""
        scored = self.accepted_scores.withColumn(
            "ord", F.struct(F.col("src_file"), F.col("row_num"), F.col("pos")))
        return first_row_per_key(scored, ["email", "hobby"], ["score"], "ord")

    @stored
    def user_hobbies(self) -> DataFrame:
        """Distinct own (user, hobby) pairs over all XML elements with an e-mail."""
        return (self.xml_slots.where(F.col("email").isNotNull())
                .select("email", "hobby").distinct())

    # ---- documents --------------------------------------------------------
    @cached_property
    def docs(self) -> DataFrame:
        return self.sources.user_docs

    @cached_property
    def doc_summary(self) -> DataFrame:
        return scan_user_documents(self.docs)

    @stored
    def doc_likes(self) -> DataFrame:
        return like_rules(document_likes(self.docs))

    @stored
    def doc_messages(self) -> DataFrame:
        return message_rules(document_messages(self.docs))

    @stored
    def doc_friends(self) -> DataFrame:
        return document_friend_lists(self.docs)

    @cached_property
    def resolved_likes(self) -> DataFrame:
        """Gate-passing likes between two known users."""
        clean = self.doc_likes.where(F.size("rules") == 0).select(*LIKE_COLUMNS)
        return resolve_endpoints(clean, self.user_keys, "liker_key", "liked_key")

    @cached_property
    def resolved_messages(self) -> DataFrame:
        clean = self.doc_messages.where(F.size("rules") == 0).select(*MESSAGE_COLUMNS)
        return resolve_endpoints(clean, self.user_keys, "sender_key", "receiver_key")

    @stored
    def likes(self) -> DataFrame:
        """First like per directed pair by (document id bytes, position)."""
        return first_likes(self.resolved_likes)

    @stored
    def messages(self) -> DataFrame:
        """Messages between known users; repeats of a full key keep the first."""
        return first_messages(self.resolved_messages)

    @stored
    def skipped_edges(self) -> DataFrame:
        """Skip log of likes and messages with an unknown endpoint."""
        return skipped_edges(self.doc_likes, self.doc_messages, self.user_keys)

    @stored
    def friendships(self) -> DataFrame:
        """One undirected friendship per pair of distinct known users."""
        edges = resolve_endpoints(self.doc_friends.where(F.col("owner_key") != F.col("friend_key")),
                                  self.user_keys, "owner_key", "friend_key")
        pairs = edges.select(
            F.least("owner_key", "friend_key").alias("email_1"),
            F.greatest("owner_key", "friend_key").alias("email_2"),
            (F.col("owner_key") < F.col("friend_key")).alias("from_1"))
        return pairs.groupBy("email_1", "email_2").agg(
            (F.max(F.col("from_1").cast("int")) + F.min(F.col("from_1").cast("int")) == 1).alias("mutual"))

    # ---- pictures ---------------------------------------------------------
    @stored
    def pictures(self) -> DataFrame:
        """Uploads of known users with bytes or a link; one profile picture each."""
        uploads = self.sources.photo_uploads.select(
            "upload_id", "owner_email", "kind", "content", "uploaded_at",
            email_key("owner_email").alias("owner_key"), strip_or_null("link").alias("link"))
        usable = uploads.where(F.col("content").isNotNull() | F.col("link").isNotNull())
        profile_winner = (usable.where(F.col("kind") == "profile").groupBy("owner_key")
                          .agg(F.max_by("upload_id", F.struct("uploaded_at", "upload_id")).alias("profile_id")))
        # Owners and their profile pictures are matched first, so that picture bytes take part in one join only.
        owners = self.user_keys.select(F.col("email").alias("owner_key")).join(profile_winner, "owner_key", "left")
        return (usable.join(owners, "owner_key")
                .select("upload_id", F.col("owner_key").alias("owner_email"),
                        F.coalesce(F.col("upload_id") == F.col("profile_id"), F.lit(False)).alias("is_profile"),
                        F.col("content").isNotNull().alias("has_content"), "link", "content"))
