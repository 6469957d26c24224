"""Tables maintained incrementally by scheduled runs, which update only what a delivery affects.

Each run is a single :class:`footfall.sources.store.Store` transaction and is atomic and idempotent:
an interrupted run changes nothing and a repeated run is skipped.
"""
