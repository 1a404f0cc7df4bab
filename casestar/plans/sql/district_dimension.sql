SELECT DISTINCT kode_kab AS district_id, kode_prov AS province_id, nama_kab AS district_name FROM case_reports
