"""Shuffle many small entries between numbered senders and receivers by batching them into few message rows.

In a direct shuffle a sender writes one row per receiver, so with millions of receivers each row would hold a
single entry. Instead, adjacent receivers share a message. A relay stage merges the messages of adjacent senders
and splits them by receiver, so in both stages each sender or relay writes about sqrt(receivers) rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from spokecast.llm.runtime import to_list_array, flatten_list_array, run_start_mask

# Each entry's offset identifies its receiver before the relay stage, and its sender after it.
ADDRESS_FIELDS = "receiver long, sender long, offsets array<smallint>"


@dataclass(frozen=True)
class Exchange:
    """A shuffle to ``receivers`` receivers from about as many senders. Up to ``most_direct`` receivers need no relay."""

    receivers: int
    most_direct: int = 4096

    @property
    def width(self) -> int:
        """The number of receivers that share a message."""
        return (
            1 if self.receivers <= self.most_direct else math.isqrt(self.receivers) + 1
        )

    def pack(
        self, sender: int, receivers: np.ndarray, **payload: np.ndarray
    ) -> pa.Table:
        """Pack a sender's entries, which must be sorted by receiver, into ``ADDRESS_FIELDS`` and one list per column."""
        offsets = receivers % self.width
        return _build_message_table(
            sender, receivers - offsets, offsets if self.width > 1 else None, payload
        )

    def deliver(self, parcels: DataFrame, num_partitions: int) -> GroupedData:
        """Shuffle the messages, through the relay stage if needed, and group them by receiver."""
        if self.width > 1:
            keyed_df = parcels.withColumn(
                "relay", F.col("sender") - F.col("sender") % self.width
            )
            relay_groups = keyed_df.repartition(
                num_partitions, "receiver", "relay"
            ).groupBy("receiver", "relay")
            parcels = relay_groups.applyInArrow(relay, parcels.schema)
        return parcels.repartition(num_partitions, "receiver").groupBy("receiver")


def relay(parcels: pa.Table) -> pa.Table:
    """Regroup messages from several senders to one receiver group into one message per receiver."""
    offsets, sizes = flatten_list_array(parcels["offsets"])
    order = np.argsort(offsets, kind="stable")
    senders = np.repeat(parcels["sender"].to_numpy(), sizes)
    payload_columns = (
        name
        for name in parcels.column_names
        if name not in ("receiver", "sender", "offsets", "relay")
    )
    payload = {
        name: flatten_list_array(parcels[name])[0][order] for name in payload_columns
    }
    receivers = parcels["receiver"][0].as_py() + offsets[order].astype(np.int64)
    return _build_message_table(
        senders.min(), receivers, senders[order] - senders.min(), payload
    )


def sender_per_entry(parcels: pa.Table, sizes: np.ndarray) -> np.ndarray:
    """Return the sender of each entry in the delivered messages, given the number of entries per message."""
    offsets = flatten_list_array(parcels["offsets"])[0]
    return np.repeat(parcels["sender"].to_numpy(), sizes) + (
        offsets if len(offsets) else 0
    )


def _build_message_table(
    sender: int, receivers: np.ndarray, offsets: np.ndarray | None, payload: dict
) -> pa.Table:
    starts = np.flatnonzero(run_start_mask(receivers))
    bounds = np.append(starts, len(receivers))
    offset_lists = (
        pa.nulls(len(starts), pa.list_(pa.int16()))
        if offsets is None
        else to_list_array(offsets.astype("i2"), bounds)
    )
    address_columns = {
        "receiver": receivers[starts],
        "sender": np.full(len(starts), sender),
        "offsets": offset_lists,
    }
    return pa.table(
        address_columns
        | {name: to_list_array(values, bounds) for name, values in payload.items()}
    )
