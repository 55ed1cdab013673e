"""Storage layer: file formats, scratch space, atomically published tables and manifests."""
