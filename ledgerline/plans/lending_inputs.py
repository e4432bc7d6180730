"""Shared inputs and business parameters of the lending reports.

``LendingParams`` holds every literal the reports depend on (run day,
channel names, code lists, cut-off days, rule sets); ``LendingInputs`` reads
the tables once per job and derives the common views: the current order
rows, valid instalments, deduplicated log events and checked-size
dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.timefn import dt_text, local_day
from ledgerline.operators.relational import latest_per_key
from ledgerline.sources.schemas import FEE_COLUMNS
from ledgerline.sources.sinks import cut_lineage
from ledgerline.sources.tables import read_table


@dataclass(frozen=True)
class LendingParams:
    run_day: date = date(2021, 3, 31)
    offset_hours: int = 8
    # SDK codes of the two apps (case-sensitive); other codes are dropped.
    app1_codes: tuple = ("I", "R", "S", "W", "L", "J", "B", "X", "A", "U", "C", "M", "P", "G", "T")
    app2_codes: tuple = ("N", "F")
    # App channel classification: store pattern or named channel -> IOS,
    # search prefixes -> SEM_ANDROID (the last one compared case-sensitively).
    ios_pattern: str = "APP_STORE"
    ios_channel: str = "orchard"
    sem_upper_prefixes: tuple = ("LOAN_SEEKSEM", "LOAN_FINDSEM")
    sem_exact_prefix: str = "LOAN_QUICKS"
    # Web campaign classification: search prefixes -> SEM_H5, feed ads -> 信息流.
    web_sem_prefixes: tuple = ("seek", "find")
    feed_ads_type: str = "I"
    # The partner channel counts no activations and maps to THIRD_PARTY;
    # the forced channel always maps to ANDROID.
    partner_channel: str = "LOAN_PARTNER_X"
    forced_android_channel: str = "hw_store"
    unknown_label: str = "UNKNOW"
    # Spend entries of these partner ids are dropped; the renamed id becomes the partner channel.
    dropped_spend_ids: tuple = ("88001", "88002", "88003")
    renamed_spend_id: str = "88004"
    # Risk rule sets.
    default_rule_set: str = "473"
    era_rule_sets: tuple = ((date(2018, 12, 12), "433"), (date(2019, 5, 23), "441"))
    loss_version: str = "20210331"
    # Funding cost rate per original term: own funds and partner funds.
    own_provider: str = "Y"
    own_funding_rates: tuple = ((3, "0.0235"), (6, "0.0413"), (12, "0.0777"))
    partner_funding_rates: tuple = ((3, "0.01795"), (6, "0.0359"), (12, "0.0718"))
    # First limits treated as small default limits.
    excluded_limits: tuple = (500, 1000, 1500, 2000)
    funnel_applied_horizons: tuple = (1, 3, 7, 15, 30)
    funnel_horizons: tuple = (1, 3, 7, 30)
    booked_statuses: tuple = ("R", "C")
    valid_instalment_statuses: tuple = ("I", "C")
    extra: dict = field(default_factory=dict)

    @property
    def run_dt(self) -> str:
        return dt_text(self.run_day)


DEFAULT_PARAMS = LendingParams()


class LendingInputs:
    """Lazily read lending tables of one data folder for one run day."""

    def __init__(self, spark: SparkSession, data_dir: str, params: LendingParams = DEFAULT_PARAMS):
        self.spark = spark
        self.data_dir = data_dir
        self.p = params
        self._pinned_first_loans: DataFrame | None = None
        self._kept: list[DataFrame] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialise a frame that several parts of one job reuse.

        The frame is written to the shared checkpoint folder, so the parts
        read it from storage and a lost executor costs no recomputation.
        """
        df = cut_lineage(df)
        self._kept.append(df)
        return df

    def pin_first_loans(self, cols) -> DataFrame:
        """Compute first loans once with ``cols`` and keep them for the rest of the job.

        Reports built from several per-loan parts call this first so that the
        order snapshot is scanned and deduplicated once instead of once per part.
        """
        self._pinned_first_loans = None
        self._pinned_first_loans = self.keep(self.first_loans(cols))
        return self._pinned_first_loans

    def release(self) -> None:
        for df in self._kept:
            df.unpersist()
        self._kept = []
        self._pinned_first_loans = None

    def day(self, c):
        return local_day(c, self.p.offset_hours)

    def table(self, name: str, recursive: bool = False) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, recursive=recursive)

    def current_orders(self, cols=None) -> DataFrame:
        """Current order rows of the run day's snapshot: per id the newest ``time_updated``.

        ``cols`` narrows the scan to the columns a report needs before the
        shuffle; all columns are kept when it is omitted.
        """
        raw = self.table("loan_orders").where(F.col("dt") == self.p.run_dt)
        if cols is not None:
            raw = raw.select(*dict.fromkeys(["id", "time_updated", *cols]))
        return latest_per_key(raw, ["id"], ["time_updated"])

    def first_loans(self, cols=None) -> DataFrame:
        """Each account's first order (``order_seq`` 1) created up to the run day, any status."""
        pinned = self._pinned_first_loans
        if pinned is not None and cols is not None and set(cols) <= set(pinned.columns):
            return pinned.select(*dict.fromkeys(["id", "time_updated", *cols, "order_seq", "time_created"]))
        need = None if cols is None else [*cols, "order_seq", "time_created"]
        orders = self.current_orders(need)
        return orders.where((F.col("order_seq") == 1) & (self.day("time_created") <= F.lit(self.p.run_day)))

    @cached_property
    def valid_instalments(self) -> DataFrame:
        """Instalments in progress or cleared, once per id (copies of an id are identical)."""
        return self.valid_instalments_where(None)

    def valid_instalments_where(self, cond, *columns) -> DataFrame:
        """Valid instalments meeting ``cond``, once per id, hash-partitioned by order.

        ``columns`` are computed before the shuffle, so that it moves a value
        read from a long log and not the log; all columns stay without them.

        Copies of an id are identical, so ``cond`` is applied before the
        deduplication. One shuffle on ``order_id`` serves the deduplication
        (an id belongs to one order), the per-order aggregates and the joins
        to orders that follow, instead of one shuffle for each.
        """
        inst = self.table("instalments").where(F.col("status").isin(*self.p.valid_instalment_statuses))
        if cond is not None:
            inst = inst.where(cond)
        if columns:
            inst = inst.select("order_id", "id", *columns)
        return inst.repartition("order_id").dropDuplicates(["order_id", "id"])

    @cached_property
    def accounts(self) -> DataFrame:
        return self.table("loan_accounts")

    def log(self, event_type: str, columns: list[str], recursive: bool = False, dedupe: bool = True) -> DataFrame:
        """Events of one type, once per ``log_id`` (redeliveries are identical copies).

        ``dedupe=False`` skips the shuffle for callers whose result does not
        change when an identical copy appears twice (set-like or
        newest-per-key uses).
        """
        df = self.table("tracking_log", recursive=recursive).where(F.col("event_type") == event_type)
        df = df.select("log_id", *[c for c in columns if c != "log_id"])
        return df.dropDuplicates(["log_id"]) if dedupe else df

    @cached_property
    def campaigns(self) -> DataFrame:
        return self.table("campaigns").select("id", "stat", "ads_type")

    @cached_property
    def fee_products(self) -> DataFrame:
        return self.table("fee_products")

    @cached_property
    def loss_rates(self) -> DataFrame:
        bands = self.table("loss_rates").where(F.col("dt") == self.p.loss_version)
        return bands

    def app_of(self, sdk_col="sdk_type"):
        """App number from the SDK code: 1, 2, or NULL for other codes."""
        s = F.col(sdk_col)
        return F.when(s.isin(*self.p.app1_codes), F.lit(1)).when(s.isin(*self.p.app2_codes), F.lit(2))

    def known_sdk(self, sdk_col="sdk_type"):
        return F.col(sdk_col).isin(*self.p.app1_codes, *self.p.app2_codes)

    def own_funded(self):
        return F.col("funding_provider") == self.p.own_provider


def fee_total(prefix: str = "") -> F.Column:
    """Sum of the nine fee columns; NULL when any of them is NULL."""
    total = None
    for c in FEE_COLUMNS:
        col = F.col(f"{prefix}{c}")
        total = col if total is None else total + col
    return total
