"""Writers: versioned tables published atomically under the session's shared folder."""
