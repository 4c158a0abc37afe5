"""Shared inputs of the screening jobs, loaded lazily from one table folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.decode import decode_payload
from ..operators.fold import distinct_screen, last_genuine_state
from ..operators.profile import build_profile
from ..operators.screening import decoded_messages
from ..session import use_utc
from ..sources.postcodes import checked_broadcast, postcode_dimension
from ..sources.tables import read_table


class Inputs:
    """Tables of one folder and the derived frames most jobs start from.

    Every attribute is a lazy DataFrame; nothing is computed until a job acts,
    except the row-count check that guards broadcasting the postcode dimension.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = use_utc(spark)
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def history(self) -> DataFrame:
        return self.table("card_transactions")

    @cached_property
    def card_member(self) -> DataFrame:
        return self.table("card_member")

    @cached_property
    def member_score(self) -> DataFrame:
        return self.table("member_score")

    @cached_property
    def score_updates(self) -> DataFrame:
        return self.table("score_updates")

    @cached_property
    def message_log(self) -> DataFrame:
        return self.table("transaction_stream")

    @cached_property
    def postcodes(self) -> DataFrame:
        """The postcode dimension (one row per integer postcode), unhinted."""
        return postcode_dimension(self.table("postcodes"))

    @cached_property
    def dim(self) -> DataFrame:
        """The postcode dimension, broadcast when its size check passes."""
        return checked_broadcast(self.postcodes, bound=self.table("postcodes"))

    @cached_property
    def profile(self) -> DataFrame:
        return build_profile(self.history, self.card_member, self.member_score)

    @cached_property
    def decoded(self) -> DataFrame:
        """Distinct messages, decoded."""
        return decoded_messages(self.message_log)

    @cached_property
    def screen(self) -> DataFrame:
        """Distinct decoded messages with profile, coordinates, reasons, rules 1-2."""
        return distinct_screen(decode_payload(self.message_log), self.profile, self.dim)

    @cached_property
    def screened(self) -> DataFrame:
        """Every distinct message scored in arrival order per card, or rejected; without payloads."""
        return last_genuine_state(decode_payload(self.message_log), self.profile, self.dim, keep_payload=False)
