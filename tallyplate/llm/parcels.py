"""Shuffle many tiny records, such as one per word, as compressed columnar batches (*parcels*).

Batching is only efficient when a parcel holds many records, so a task writes to at most `FAN_OUT`
buckets. With more shards than that, each bucket covers a range of shards, and each further shuffle
merges the parcels of a range and repartitions them into narrower ranges.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, spark_partition_id

from tallyplate.llm import arrays, tasks

FAN_OUT = 512

MESSAGE_SCHEMA = "shard int, is_memo boolean, contents map<string, binary>"

# Named arrays whose last axis indexes the records.
Records = dict[str, np.ndarray]


@dataclass(frozen=True)
class Route:
    """A multi-stage shuffle plan that routes records to their shards.

    `shrink` encodes a parcel's records compactly, and `expand` decodes them. Both must pass
    unrecognised arrays through.
    """

    spans: tuple[int, ...]
    shrink: Callable[[Records], Records] = dict
    expand: Callable[[Records], Records] = dict

    @classmethod
    def to(cls, num_shards: int, *codec: Callable[[Records], Records]) -> "Route":
        """Build the route with the fewest shuffles. `spans` holds each hop's shards per bucket."""
        num_hops = next(hops for hops in count(1) if FAN_OUT**hops >= num_shards)
        fan_out = next(width for width in count(1) if width**num_hops >= num_shards)
        return cls(tuple(fan_out**hop for hop in reversed(range(num_hops))), *codec)

    def parcels(
        self, shard_ids: np.ndarray, records: Records, hop: int = 0
    ) -> list[dict]:
        """Pack records into one parcel row per destination bucket of the given hop."""
        buckets, shard_offsets = np.divmod(shard_ids, self.spans[hop])
        records, rows = records | {"onward": shard_offsets}, []
        for bucket, indices in arrays.group_indices(buckets):
            contents = {
                name: values.take(indices, axis=-1) for name, values in records.items()
            }
            rows.append(
                _build_row(
                    bucket * self.spans[hop], self.shrink(contents), is_memo=False
                )
            )
        return rows

    def deliver(self, rows: DataFrame) -> DataFrame:
        """Run the intermediate shuffles, after which `shard` is each record's final shard."""
        for hop, span in enumerate(self.spans[:-1], 1):
            # Salt each range with one `lane` per shard. The salt is stable across task retries.
            group_keys = {
                "range": floor(col("shard") / span),
                "lane": spark_partition_id() % span,
            }
            relay_fn = partial(self._relay, hop)
            rows = tasks.map_groups(
                rows.withColumns(group_keys), list(group_keys), relay_fn, MESSAGE_SCHEMA
            )
        return rows

    def _relay(self, hop: int, rows: pa.Table) -> list[dict]:
        if not (batches := list(map(self.expand, unpack_parcels(rows)))):
            return extract_memos(rows)
        records = concat_records(batches)
        first_shard = rows["range"][0].as_py() * self.spans[hop - 1]
        return self.parcels(
            first_shard + records["onward"], records, hop
        ) + extract_memos(rows)


def build_memo_row(shard: int, contents: Records) -> dict:
    """Build a *memo*: a row of arbitrary arrays for one shard, forwarded without being unpacked."""
    return _build_row(shard, contents, is_memo=True)


def extract_memos(rows: pa.Table) -> list[dict]:
    """Return only the memo rows."""
    return rows.filter(rows["is_memo"]).to_pylist()


def unpack_parcels(rows: pa.Table) -> list[Records]:
    """Deserialize each parcel row, skipping memos. Records are still encoded by `Route.shrink`."""
    return [unpack_contents(row) for row in rows.to_pylist() if not row["is_memo"]]


def unpack_contents(row: dict) -> Records:
    """Deserialize the arrays in a parcel or memo row."""
    return {name: arrays.unpack(packed) for name, packed in row["contents"]}


def concat_records(parts: list[Records], **index_targets: str) -> Records:
    """Concatenate parcels' arrays. Pass `name="target"` to rebase an array of indices into another."""
    combined = {}
    for name in parts[0]:
        chunks = [part[name] for part in parts]
        if name in index_targets:
            offsets = arrays.offsets([len(part[index_targets[name]]) for part in parts])
            chunks = [chunk + offset for chunk, offset in zip(chunks, offsets)]
        combined[name] = np.concatenate(chunks, axis=-1)
    return combined


def _build_row(shard: int, contents: Records, is_memo: bool) -> dict:
    packed = [(name, arrays.pack(values)) for name, values in contents.items()]
    return {"shard": shard, "is_memo": is_memo, "contents": packed}
