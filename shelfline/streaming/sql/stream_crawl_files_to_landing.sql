FROM $import_crawl_files
