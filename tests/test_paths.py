"""Frequent sequences against a search of all, and forecasts by how well they rank sessions."""

import re
from collections import Counter, defaultdict

from quarry.functions.events import decode_envelope
from quarry.operators.paths import frequent_sequences
from quarry.session import read_table


def test_frequent_sequences(spark, sf0001):
    lines = read_table(spark, sf0001, "session_log")
    by_session, seen = defaultdict(list), set()
    for r in lines.select("line_id", "value", decode_envelope("value").alias("e")).orderBy("line_id").collect():
        e = r.e
        if r.value not in seen and e and e._corrupt_record is None and e.sid and e.op and ">" not in e.op and re.fullmatch("[0-9]{13}", e.ts or ""):
            by_session[e.sid].append((int(e.ts), r.line_id, e.op))
        seen.add(r.value)
    operations = [[op for *_, op in sorted(events)] for events in by_session.values()]

    def holds(events, sequence):
        rest = iter(events)
        return all(op in rest for op in sequence)

    want, longest = {}, [()]
    least = max(4, len(operations) / 5)
    while longest:
        tried = {s + (op,) for s in longest for op in {op for events in operations for op in events}}
        counts = Counter({s: sum(holds(events, s) for events in operations) for s in tried})
        longest = [s for s, n in counts.items() if n >= least]
        want |= {">".join(s): (len(s), counts[s]) for s in longest}
    got = frequent_sequences(lines, 0.2, 4).collect()
    assert {r.sequence: (r.n_ops, r.n_sessions) for r in got} == want and len(got) == len(want) > 8
    assert frequent_sequences(lines.where("false")).count() == 0
