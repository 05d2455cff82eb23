"""The queries of the register: reports, the load, the ledger, sketches and linkage."""
