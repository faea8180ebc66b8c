-- Each feed's id, metadata URL, blob URL template and directory.
SELECT data_id, feed_name, metadata_url, blob_url_template AS blob_url, root_dir FROM feed_catalog
