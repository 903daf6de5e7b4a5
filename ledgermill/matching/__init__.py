"""Entity resolution and similarity matching jobs for issuers, label variants, duplicate reports and peers."""
