"""Word-level language identification using a linear-chain conditional random field (CRF)."""
