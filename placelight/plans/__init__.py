"""End-to-end jobs: step orchestration, persistence, publishing and resumption."""
