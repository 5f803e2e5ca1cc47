"""Tables updated incrementally from an event stream.

Events can arrive more than a year late and must not be dropped, so no stream uses a watermark.
State is stored off-heap in RocksDB. All stateful operators are aggregations, which partially
aggregate a hot key's rows before the shuffle.
"""
