"""What jobs need from the cluster: a session, shared storage and partition counts."""
