"""Track the tail of each probe's audit log in the state store.

A *tail* is the last success and the failures after it. Earlier entries stay irrelevant whatever data arrives later.
"""

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from ontoprobe.analytics.history import PROBE_KEY
from ontoprobe.streaming.job import hash_partition

# A Python UDF call takes milliseconds, far longer than updating one tail, so probes are bucketed to share calls and state rows.
STATE_BUCKETS = 8192

# Timestamps are stored as epoch microseconds to avoid time zone conversion.
_ENTRY_SCHEMA = "audited_at BIGINT, entry_id BIGINT, parsed_successfully BOOLEAN, http_status STRING"
_PROBE_STATE_SCHEMA = f"iri STRING, accept_header STRING, tail ARRAY<STRUCT<{_ENTRY_SCHEMA}>>, evicted_until BIGINT"
_STATE_SCHEMA = f"probes ARRAY<STRUCT<{_PROBE_STATE_SCHEMA}>>"
_OUTPUT_SCHEMA = f"iri STRING, accept_header STRING, {_ENTRY_SCHEMA}, is_evicted BOOLEAN, is_partial BOOLEAN"


def track_probe_tails(
    audit_log: DataFrame, max_state_entries: int, buckets: int = STATE_BUCKETS
) -> DataFrame:
    """Emit the tail entries of every probe updated in a micro-batch.

    State holds at most ``max_state_entries`` entries per probe. Entries evicted from a longer tail are emitted with
    ``is_evicted``, and the caller must persist them. The probe's rows are flagged ``is_partial`` for as long as the
    evicted entries may still belong to its tail.
    """
    entry_columns = StructType.fromDDL(_ENTRY_SCHEMA).names
    output_columns = StructType.fromDDL(_OUTPUT_SCHEMA).names

    def update_tail(
        probe: tuple, probe_states: dict, entries: list[tuple]
    ) -> list[tuple]:
        """Merge new entries into a probe's state and return the evicted rows."""
        tail, evicted_until = probe_states.get(probe, ([], None))
        tail, evicted = sorted({*map(tuple, tail), *entries}), []
        del tail[
            : max(
                (index for index, (_, _, parsed, _) in enumerate(tail) if parsed),
                default=0,
            )
        ]
        if len(tail) > max_state_entries:
            latest_time = tail[-1][0]
            evicted_until = (
                latest_time
                if evicted_until is None
                else max(latest_time, evicted_until)
            )
            tail, evicted = tail[:1], tail[1:]
        first_time, _, first_parsed, _ = tail[0]
        if evicted_until is not None and first_parsed and first_time > evicted_until:
            evicted_until = None
        probe_states[probe] = tail, evicted_until
        return [(*probe, *entry, True, True) for entry in evicted]

    def update_bucket(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        probe_states = {
            (iri, accept): probe_state
            for iri, accept, *probe_state in (state.get[0] if state.exists else ())
        }
        updated_probes = set()
        for batch in batches:
            new_entries = defaultdict(list)
            for row in zip(
                *(batch[name].tolist() for name in (*PROBE_KEY, *entry_columns))
            ):
                new_entries[row[:2]].append(row[2:])
            updated_probes.update(new_entries)
            if evicted := [
                row
                for probe, entries in new_entries.items()
                for row in update_tail(probe, probe_states, entries)
            ]:
                yield pd.DataFrame(evicted, columns=output_columns)
        state.update(
            ([(*probe, *probe_state) for probe, probe_state in probe_states.items()],)
        )
        rows = [
            (*probe, *entry, False, probe_states[probe][1] is not None)
            for probe in updated_probes
            for entry in probe_states[probe][0]
        ]
        yield pd.DataFrame(rows, columns=output_columns)

    bucket = hash_partition(*PROBE_KEY, buckets=buckets).alias("bucket")
    entries = audit_log.withColumn("audited_at", unix_micros("audited_at")).select(
        bucket, *PROBE_KEY, *entry_columns
    )
    tails = entries.groupBy("bucket").applyInPandasWithState(
        update_bucket,
        _OUTPUT_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return tails.withColumn("audited_at", timestamp_micros("audited_at"))
