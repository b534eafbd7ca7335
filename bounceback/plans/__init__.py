"""Multi-step jobs that write to a warehouse: builds, exports, incremental merges and storage layouts."""
